"""Removal of passages that an earlier document already has, by recompression.

Texts are parsed bottom up: in each round neighbouring symbols ``a b`` merge
into one new symbol wherever ``a`` falls on the left and ``b`` on the right
side of a fixed split of all symbols.  The new symbol's name is a hash of its
parts, so every task gives the same pair the same name.  Equal symbols fall on
the same side and never merge, so a run of one symbol keeps one name however
long it is, and a window that sees only part of the run still finds it.

Whether two symbols merge depends on these two alone.  Equal passages are
therefore parsed alike except near their ends, and every window of ``4 * 2**r
- 3`` words holds a symbol of round ``r`` that is the same in each of its
copies.  Each window picks one such symbol, and:

1. a first exchange finds the symbols, taken with the words that fix their
   ends, that two documents share;
2. a second one compares the whole windows around shared symbols only, and
   finds the first document of each.

Documents are dealt into blocks of bounded size.  A block reports a symbol or
window once, so a passage that a third of all documents hold costs one row per
block, not one per document.
"""

from __future__ import annotations

import hashlib
import re
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopvigil.llm.words import RangeHash, mix, name_words, utf8_texts

#: Mean number of documents in a block.
BLOCK_DOCUMENTS = 400

#: Each word with the white space behind it.
_WORD_AND_GAP = re.compile(rb"[^\x20\x09-\x0d]+[\x20\x09-\x0d]*")

_FOUND = "name long, block long, first long, last long"
_LAST_ID = np.iinfo(np.int64).max
_NO_SYMBOL = np.iinfo(np.uint64).max


def rounds_for(window: int) -> int:
    """Rounds after which each ``window`` words still hold a settled symbol."""
    return ((window + 3) // 4).bit_length() - 1


def recompress(names: np.ndarray, rounds: int) -> np.ndarray:
    """Where each symbol starts after ``rounds`` rounds; one more start ends the last."""
    symbols, starts = mix(names), np.arange(len(names) + 1)
    for step in range(rounds):
        right = (mix(symbols + np.uint64(step + 1)) >> np.uint64(63)).astype(bool)
        first = np.ones(len(symbols), bool)
        first[1:] = right[:-1] | ~right[1:]
        kept = np.flatnonzero(first)
        paired = np.diff(kept, append=len(symbols)) == 2
        merged = symbols[kept]
        merged[paired] = mix(merged[paired] * np.uint64(3) + symbols[kept[paired] + 1])
        symbols, starts = merged, np.append(starts[kept], starts[-1])
    return starts


class _Block:
    """The documents of one block as one sequence of words."""

    def __init__(self, table: pa.Table, window: int):
        self.window = window
        self.ids = table["id"].fill_null(_LAST_ID).to_numpy()
        self.texts = utf8_texts(table["text"])
        words = [text.split() for text in self.texts]
        self.counts = np.fromiter(map(len, words), np.int64, len(words))
        self.names = name_words(list(chain.from_iterable(words)))
        self.starts = np.concatenate([[0], np.cumsum(self.counts)])
        self.whole = np.array(
            [int.from_bytes(hashlib.sha256(self.names[a:b].tobytes()).digest()[:8], "little")
             for a, b in zip(self.starts[:-1], self.starts[1:], strict=True)], np.uint64)
        self.ranges = RangeHash(self.names)

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and document of each window of the documents marked in ``chosen``."""
        sizes = np.where(chosen, np.maximum(self.counts - self.window + 1, 0), 0)
        documents = np.repeat(np.arange(len(sizes)), sizes)
        within = np.arange(len(documents)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.starts[documents] + within, documents

    def window_names(self, starts: np.ndarray) -> np.ndarray:
        return self.ranges(starts, starts + self.window)

    def symbol_names(self, starts: np.ndarray) -> np.ndarray:
        """Name of the symbol that each window picks, with the words that fix its ends.

        A window picks the smallest name among the symbols that lie ``margin``
        words inside it; that far in, the parse depends on nothing outside.
        """
        rounds = rounds_for(self.window)
        margin = 2**rounds - 1
        room = self.window - 2 * margin
        at = recompress(self.names, rounds)
        # Per word: the symbol that starts there, or none (the largest value).
        value = np.full(len(self.names), _NO_SYMBOL)
        length = np.diff(at)
        value[at[:-1]] = self.ranges(np.maximum(at[:-1] - margin, 0),
                                     np.minimum(at[1:] + margin, len(self.names)))
        best = np.full(max(len(self.names) - self.window + 1, 0), _NO_SYMBOL)
        for offset in range(room):
            if room - offset < 2**rounds:  # from here on, longer symbols stick out
                value[at[:-1][length > room - offset]] = _NO_SYMBOL
            np.minimum(best, value[margin + offset:][:len(best)], out=best)
        return best[starts]

    def originals(self) -> np.ndarray:
        """Marks the first of each set of equal documents in this block."""
        order = np.lexsort((self.ids, self.whole))
        marks = np.zeros(len(order), bool)
        if len(order):
            marks[order] = np.diff(self.whole[order], prepend=~self.whole[order[:1]]) != 0
        return marks


def _found(block: int, names: np.ndarray, ids: np.ndarray) -> pa.Table:
    """One row per name: the block and the smallest and largest document id with it."""
    order = np.argsort(names)
    names, ids = names[order], ids[order]
    at = np.flatnonzero(np.diff(names, prepend=~names[:1]))
    reduce = (lambda f: f.reduceat(ids, at)) if len(at) else (lambda f: ids)
    return pa.table({"name": names[at].view(np.int64), "block": np.full(len(at), block),
                     "first": reduce(np.minimum), "last": reduce(np.maximum)})


def _first_of(table: pa.Table, names: np.ndarray) -> np.ndarray:
    """First document of each name by ``table``; the largest id where it has none."""
    known = table["name"].to_numpy().view(np.uint64)
    if not len(known):
        return np.full(len(names), _LAST_ID)
    order = np.argsort(known)
    known, first = known[order], table["first"].to_numpy()[order]
    at = np.minimum(np.searchsorted(known, names), len(known) - 1)
    return np.where(known[at] == names, first[at], _LAST_ID)


def _symbol_rows(window: int):
    """Per block: the picked symbols of its windows, and a name for each whole text."""

    def rows(key, table):
        block = _Block(table, window)
        starts, documents = block.windows(block.originals())
        names = block.symbol_names(starts)
        new = np.ones(len(names), bool)
        new[1:] = (names[1:] != names[:-1]) | (documents[1:] != documents[:-1])
        return _found(key[0].as_py(), np.concatenate([names[new], block.whole]),
                      np.concatenate([block.ids[documents[new]], block.ids]))

    return rows


def _window_rows(window: int):
    """Per block: the windows around shared symbols, leaving out copies of whole texts."""

    def rows(key, table, shared):
        block = _Block(table, window)
        new = block.originals() & (_first_of(shared, block.whole) >= block.ids)
        starts, documents = block.windows(new)
        near = _first_of(shared, block.symbol_names(starts)) < _LAST_ID
        copies = ~new & (block.counts >= window)
        first = np.minimum(_first_of(shared, block.whole), _first_in_block(block))
        # Copies of whole texts go on to the last step under the text's name.
        return _found(key[0].as_py(),
                      np.concatenate([block.window_names(starts[near]), *[block.whole[copies]] * 2]),
                      np.concatenate([block.ids[documents[near]], block.ids[copies], first[copies]]))

    return rows


def _first_in_block(block: _Block) -> np.ndarray:
    """For each document, the smallest id in its block with the same words."""
    order = np.lexsort((block.ids, block.whole))
    marks = block.originals()[order]
    first = np.empty(len(order), np.int64)
    first[order] = block.ids[order][marks][np.cumsum(marks) - 1] if len(order) else 0
    return first


def _cut(window: int):
    """Per block: the documents without the words of windows that came earlier."""

    def rows(key, table, earlier):
        block = _Block(table, window)
        copied = (_first_of(earlier, block.whole) < block.ids) & (block.counts >= window)
        starts, documents = block.windows(~copied)
        known = _first_of(earlier, block.window_names(starts)) < block.ids[documents]
        edges = np.zeros(len(block.names) + 1, np.int64)
        np.add.at(edges, starts[known], 1)
        np.add.at(edges, starts[known] + window, -1)
        gone = np.cumsum(edges)[:-1] > 0
        texts, removed = [], []
        for text, whole, a, b in zip(block.texts, copied, block.starts[:-1], block.starts[1:],
                                     strict=True):
            n = int(b - a) if whole else int(np.count_nonzero(gone[a:b]))
            if n == b - a and n:
                text = b""
            elif n:
                text = b"".join(compress(_WORD_AND_GAP.findall(text), ~gone[a:b]))
            texts.append(text)
            removed.append(n)
        kept = pa.array(texts, pa.binary()).cast(pa.string())
        null = table["text"].combine_chunks().is_null()
        return pa.table({
            "id": table["id"], "text": pa.compute.if_else(null, pa.scalar(None, pa.string()), kept),
            "n_words": block.counts, "n_removed": np.array(removed, np.int64),
            "rest": table["rest"]})

    return rows


def drop_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Take out every word of a ``window``-word passage that an earlier document has.

    Returns the columns of ``docs``, the text without those words and the white
    space behind each, and ``n_words`` and ``n_removed`` (columns of these
    names are replaced).  A passage is judged on the input: the document with
    the smallest id keeps it.  Rows that share an id don't count as earlier
    than each other; a null id comes after all others.  A null text stays null
    and has no words; texts shorter than the window are unchanged.

    Names are 64-bit hashes: a window is taken for another one with a
    probability of (number of distinct windows) / 2**64.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    others = [c for c in docs.columns if c not in (id_col, text_col, "n_words", "n_removed")]
    rest = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(0)
    blocks = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                         rest.alias("rest"))
    n_blocks = max(1, docs.count() // BLOCK_DOCUMENTS)
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
    rest_type = blocks.schema["rest"].dataType.simpleString()

    everywhere = Window.partitionBy("name")
    symbols = blocks.groupBy("block").applyInArrow(_symbol_rows(window), _FOUND)
    shared = (symbols.withColumn("first_of_all", F.min("first").over(everywhere))
              .withColumn("last_of_all", F.max("last").over(everywhere))
              .where("first_of_all < last_of_all")
              .select("block", "name", F.col("first_of_all").alias("first")))
    windows = (blocks.groupBy("block").cogroup(shared.groupBy("block"))
               .applyInArrow(_window_rows(window), _FOUND))
    earlier = (windows.withColumn("first_of_all", F.min("first").over(everywhere))
               .where("first_of_all < last")
               .select("block", "name", F.col("first_of_all").alias("first")))
    result = (blocks.groupBy("block").cogroup(earlier.groupBy("block"))
              .applyInArrow(_cut(window), f"id long, text string, n_words long, n_removed long, "
                                          f"rest {rest_type}"))
    columns = [F.col("id").cast(docs.schema[id_col].dataType).alias(id_col) if c == id_col
               else F.col("text").alias(text_col) if c == text_col
               else F.col(f"rest.`{c}`")
               for c in docs.columns if c not in ("n_words", "n_removed")]
    return result.select(*columns, "n_words", "n_removed")
