"""Languages of texts, by word, with spans for texts that mix them.

The script of a word narrows the languages down to those that use it.  Each
word is then scored by its character n-grams in every language left, and the
Viterbi path through all words, with a penalty for each change of language,
divides the text into spans.  Where no other language gains more than half
the penalty on any stretch, the path stays in one language and isn't searched.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Labelled texts per language from which n-grams are counted, at most.
TRAINING_TEXTS = 1500
#: Equal parts in which they are chosen, so that tasks can drop the rest before the shuffle.
TRAINING_PARTS = 10
#: N-gram lengths, and buckets into which n-grams are hashed.
GRAMS, BUCKETS = (1, 2, 3, 4), 1 << 16
#: Log-likelihood that a change of language costs.
SWITCH = 12.0
#: Share of a language's letters in a script from which on it counts as using it.
SCRIPT_SHARE = 0.01
#: Words whose scores a task remembers.
REMEMBERED = 300_000
UNKNOWN = "und"

#: First code points of ranges of one script; ranges between them share the last one's number.
SCRIPT_STARTS = np.array([
    0x0000,  # Latin
    0x0370,  # Greek
    0x0400,  # Cyrillic
    0x0530,  # Armenian
    0x0590,  # Hebrew
    0x0600,  # Arabic
    0x0900,  # scripts of India
    0x0E00,  # Thai, Lao, Tibetan, Burmese
    0x10A0,  # Georgian
    0x1100,  # Hangul letters
    0x1200,  # Ethiopic and others
    0x1E00,  # more Latin
    0x1F00,  # more Greek
    0x2000,  # signs
    0x3040,  # Kana
    0x3400,  # Han
    0xA000,  # others
    0xAC00,  # Hangul
    0xD7B0,  # others
])


class Model(NamedTuple):
    """Learned languages, log-probabilities of n-grams, and scripts of each language."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray


_LETTERS: list[np.ndarray] = []


def _letters(points: np.ndarray) -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _LETTERS[0][points]


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-gram buckets and the word of each; letters per word, and each word's script."""
    points = np.frombuffer((" " + " ".join(words) + " ").lower().encode("utf-32-le"), np.uint32)
    letter = _letters(points)
    # Lower-casing can lengthen a word but makes no new space.
    word = np.cumsum(points == 32) - 1
    buckets, owners = [], []
    code = np.zeros(len(points), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        ends = len(points) - n + 1
        code = (code[:ends] + points[n - 1:].astype(np.uint64) + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
        if n in GRAMS:
            # A word takes the spaces on both sides of it, but nothing behind them.
            last = word[n - 1:] - (points[n - 1:] == 32)
            inside = (word[:ends] == last) & ((n > 1) | (points[:ends] != 32))
            buckets.append((code[inside] >> np.uint64(40)) % np.uint64(BUCKETS))
            owners.append(word[:ends][inside])
    counts = np.bincount(word[letter], minlength=len(words))[:len(words)]
    script = np.zeros(len(words), np.int64)
    at = np.flatnonzero(letter)[::-1]  # a word's first letter is written last
    script[word[at]] = np.searchsorted(SCRIPT_STARTS, points[at], "right") - 1
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners), counts, script


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn languages from up to ``TRAINING_TEXTS`` whole labelled texts of each.

    The texts of a language are chosen by their hash, an equal number from each
    of ``TRAINING_PARTS`` parts.  The driver gets one number per language and
    n-gram bucket, whatever the size of the input.
    """
    number = F.xxhash64("text")
    chosen = (labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
              .where("lang is not null and text is not null")
              .withColumn("place", F.row_number().over(
                  Window.partitionBy("lang", F.pmod(number, F.lit(TRAINING_PARTS))).orderBy(number)))
              .where(F.col("place") <= TRAINING_TEXTS // TRAINING_PARTS).select("lang", "text"))

    def count(batches):
        for batch in batches:
            for lang, text in zip(*[batch[c].to_pylist() for c in ("lang", "text")], strict=True):
                words = text.split()
                if words:
                    buckets, _, letters, script = _grams(words)
                    keys, n = np.unique(buckets, return_counts=True)
                    scripts, many = np.unique(np.repeat(script, letters), return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "lang": [lang] * (len(keys) + len(scripts)),
                        "key": np.concatenate([keys, -1 - scripts]), "n": np.concatenate([n, many])})

    counted = (chosen.mapInArrow(count, "lang string, key long, n long")
               .groupBy("lang", "key").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counted["lang"].to_pylist()))
    place = np.array([languages.index(x) for x in counted["lang"].to_pylist()], np.int64)
    key, n = counted["key"].to_numpy(), counted["n"].to_numpy()
    grams, scripts = np.zeros((BUCKETS, len(languages))), np.zeros((len(SCRIPT_STARTS), len(languages)))
    grams[key[key >= 0], place[key >= 0]] = n[key >= 0]
    scripts[-1 - key[key < 0], place[key < 0]] = n[key < 0]
    grams = np.log((grams + 0.5) / (grams + 0.5).sum(0))
    return Model(languages, grams.astype(np.float32),
                 scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(0), 1))


def path(scores: np.ndarray) -> np.ndarray:
    """The likeliest language of each word, where every change costs ``SWITCH``."""
    best = int(scores.sum(0).argmax())
    gain = np.cumsum(np.vstack([np.zeros(scores.shape[1]), scores - scores[:, best:best + 1]]), axis=0)
    # k changes make k + 1 stretches, which can't gain k * SWITCH if each gains half of it at most.
    if (gain - np.minimum.accumulate(gain)).max() <= SWITCH / 2:
        return np.full(len(scores), best)
    total, came = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        top = max(total)
        source, least = total.index(top), top - SWITCH
        came.append([source if value < least else -1 for value in total])
        total = [max(value, least) + score for value, score in zip(total, row, strict=True)]
    labels = np.empty(len(scores), np.int64)
    now = total.index(max(total))
    for at in range(len(scores) - 1, -1, -1):
        labels[at] = now
        now = came[at][now] if came[at][now] >= 0 else now
    return labels


class _Scorer:
    """Scores of words under a model; keeps those of words seen before."""

    def __init__(self, model: Model):
        self._model = model
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._scores = np.empty((0, len(self._model.languages)), np.float32)
        self._letters = np.empty(0, np.int64)

    def __call__(self, texts: list[list[str]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text, the scores and the letters of its words."""
        if len(self._place) > REMEMBERED:
            self._forget()
        new = list(set().union(*texts).difference(self._place))
        if new:
            buckets, owners, letters, script = _grams(new)
            scores = np.stack([np.bincount(owners, self._model.grams[buckets, k], len(new))
                               for k in range(len(self._model.languages))], axis=1)
            able = self._model.scripts[script]
            able |= ~able.any(1, keepdims=True)
            # Languages that don't use the word's script fall behind the last of the others.
            least = np.where(able, scores, np.inf).min(1, keepdims=True)
            scores = np.where(able, scores, np.minimum(scores, least - SWITCH))
            scores -= scores.max(1, keepdims=True)
            scores[letters == 0] = 0
            self._place.update(zip(new, range(len(self._place), len(self._place) + len(new)), strict=True))
            self._scores = np.concatenate([self._scores, scores.astype(np.float32)])
            self._letters = np.concatenate([self._letters, letters])
        places = [np.fromiter(map(self._place.__getitem__, words), np.int64, len(words))
                  for words in texts]
        return [(self._scores[p], self._letters[p]) for p in places]


def identify_languages(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add each text's language to ``docs``.

    ``lang_pred`` is the language with most letters, ``score`` its share of
    them (0 to 1), and ``spans`` lists the stretches of one language: ``lang``,
    the first word and the number of words.  Null texts and texts without a
    letter are ``und`` with a score of 0 and no spans, as are all texts if the
    model knows no language.  Columns of ``docs`` with these names are replaced.
    """
    added = ("lang_pred", "score", "spans")
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added])
    sent = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by BUCKETS

    def judge(scores: np.ndarray, letters: np.ndarray) -> dict:
        languages = sent.value.languages
        if not languages or not letters.any():
            return {"lang_pred": UNKNOWN, "score": 0.0, "spans": []}
        labels = path(scores)
        shares = np.bincount(labels, letters, len(languages)) / letters.sum()
        starts = np.flatnonzero(np.diff(labels, prepend=-1))
        return {"lang_pred": languages[shares.argmax()], "score": float(shares.max()),
                "spans": [{"lang": languages[labels[a]], "first_word": int(a), "n_words": int(b - a)}
                          for a, b in zip(starts, [*starts[1:], len(labels)], strict=True)]}

    spans = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()),
                                ("n_words", pa.int64())]))

    def rows(batches):
        scorer = _Scorer(sent.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [judge(*x) for x in
                         scorer([(text or "").split() for text in part[text_col].to_pylist()])]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *[pa.array([x[k] for x in found], t) for k, t in
                                      zip(added, (pa.string(), pa.float64(), spans), strict=True)]],
                    [*part.schema.names, *added])

    schema = StructType(docs.schema.fields + StructType.fromDDL(
        "lang_pred string, score double, "
        "spans array<struct<lang: string, first_word: long, n_words: long>>").fields)
    return docs.mapInArrow(rows, schema)
