"""Packing of tokenized documents into training sequences of a fixed length.

Documents are dealt into groups at random, and each group is packed on its own:
whole sequences are cut from long documents, and what is left goes, longest
first, into the first sequence with room for it.  A tournament tree over the
free room of all sequences finds that one in logarithmic time.  The emptiest
sequences are then taken apart to fill the gaps of the others; the last one is
divided into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain, pairwise
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Mean number of documents in a group.
GROUP_DOCUMENTS = 1000
#: Words whose ids a worker remembers, about.  It keeps them between tasks, so they must stay small (200 bytes each).
REMEMBERED = 250_000
#: Stands between words that are encoded together; words that hold it are encoded alone.
_MARK = "0"
#: Letters and the punctuation after them.  "İ" is left out as its lower case is a letter and a mark.
_PARTS = r"^(?P<letters>[^\PLİ]+)(?P<end>[[:punct:]]*)$"
#: Bytes of text that are encoded at a time, about.
BATCH_BYTES = 2_000_000


class RoomTree:
    """Free room of a row of bins, each inner node holding the most below it."""

    def __init__(self, bins: int, room: int):
        self._leaves = 1 << max(0, bins - 1).bit_length()
        self._most = [room] * (2 * self._leaves)

    def put(self, size: int) -> int:
        """Put ``size`` into the first bin with room for it; returns the bin."""
        node = 1
        while node < self._leaves:
            node *= 2
            node += self._most[node] < size
        self._most[node] -= size
        found = node - self._leaves
        while node > 1:
            node //= 2
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])
        return found


#: A stretch of one document: its row, where it starts and how long it is.
Piece = tuple[int, int, int]


def pack(sizes: list[int], length: int) -> list[list[Piece]]:
    """Sequences of pieces that together hold each document once.

    Every sequence is ``length`` long, but for a few whose lengths are powers of two.
    """
    full, rest = [], []
    for row, size in enumerate(sizes):
        cut = size - size % length
        full += [[(row, start, length)] for start in range(0, cut, length)]
        if size > cut:
            rest.append((row, cut, size - cut))
    rest.sort(key=lambda piece: -piece[2])
    tree = RoomTree(len(rest), length)
    bins: dict[int, list[Piece]] = {}
    for piece in rest:
        bins.setdefault(tree.put(piece[2]), []).append(piece)

    # The fullest first; the emptiest give what the others lack.
    filled = sorted(bins.values(), key=lambda b: -sum(p[2] for p in b))
    at, last = 0, len(filled) - 1
    while at < last:
        gap = length - sum(p[2] for p in filled[at])
        while gap and at < last:
            row, start, size = filled[last].pop()
            moved = min(gap, size)
            if size > moved:
                filled[last].append((row, start, size - moved))
            filled[at].append((row, start + size - moved, moved))
            gap -= moved
            last -= not filled[last]
        at += not gap
    return full + filled[:last] + (_powers_of_two(filled[last]) if filled else [])


def _powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """Divide a sequence into ones whose lengths are powers of two."""
    total = sum(p[2] for p in pieces)
    pieces, parts = pieces[::-1], []
    for bit in reversed(range(total.bit_length())):
        need = total & 1 << bit
        part = []
        while need:
            row, start, size = pieces.pop()
            taken = min(need, size)
            if size > taken:
                pieces.append((row, start + taken, size - taken))
            part.append((row, start, taken))
            need -= taken
        if part:
            parts.append(part)
    return parts


class _Encoder:
    """Token ids of texts; known words are looked up if the tokenizer treats each alone.

    If it also ignores case and cuts punctuation off, "Word," is looked up as
    "word" and ",", which leaves far fewer words to encode.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4")
        a, b, both, mark = self._ids(["a", "b", f"a \n\t b {_MARK} a", _MARK])
        self._by_word = len(mark) == 1 and both == a + b + mark + a
        self._by_part = self._by_word and self._cuts_punctuation()
        self._mark = mark[0]
        self._known: dict[str, bytes] = {}
        self._again: set[str] = set()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cuts_punctuation(self) -> bool:
        """Whether case is ignored, and letters never share a token with punctuation after them."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        if normalizer is None or splitter is None or normalizer.normalize_str(ascii_letters) != ascii_letters.lower():
            return False
        for mark in punctuation:
            cut = [piece for piece, _ in splitter.pre_tokenize_str(f"aéж漢{mark}")]
            if len(cut) != 2 or cut[1] != mark:
                return False
        # Added tokens are found before anything is cut, so none may lie in letters and punctuation.
        stems = [x.content.rstrip(punctuation) for x in self._tokenizer.get_added_tokens_decoder().values()]
        return all(stem and not stem.isalpha() for stem in stems)

    def _learn(self, words: list[str]) -> None:
        """Encode new words, a thousand at a time with a mark between them."""
        alone = [word for word in words if _MARK in word]
        joined = [word for word in words if _MARK not in word]
        for at in range(0, len(joined), 1000):
            some = joined[at:at + 1000]
            ids = np.array(self._ids([f" {_MARK} ".join(some)])[0], self.dtype)
            ends = [-1, *np.flatnonzero(ids == self._mark).tolist(), len(ids)]
            raw, size = ids.tobytes(), self.dtype.itemsize
            self._known.update(zip(some, [raw[(a + 1) * size:b * size] for a, b in pairwise(ends)],
                                   strict=True))
        self._known.update(zip(alone, [np.array(x, self.dtype).tobytes() for x in self._ids(alone)], strict=True))

    def __call__(self, texts: list[str]) -> pa.Array:
        if not self._by_word:
            return pa.array([np.array(self._ids([x])[0], self.dtype).tobytes() for x in texts], pa.binary())
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = split.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), b"")

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words, put together from their parts if that gives the same."""
        if not self._by_part:
            return self._look_up(words)
        parts = pc.extract_regex(words, _PARTS)
        letters = pc.coalesce(pc.ascii_lower(pc.struct_field(parts, "letters")), words)
        ends = pc.coalesce(pc.struct_field(parts, "end"), "")
        found = [part.dictionary_encode() for part in (letters, ends)]
        return pc.binary_join_element_wise(
            *(self._look_up(part.dictionary).take(part.indices) for part in found), b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words; new ones are encoded and remembered."""
        wanted = words.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in wanted if word not in self._known]
        self._again.update(wanted)
        self._again.difference_update(new)
        self._learn(new)
        ids = pa.array([self._known[word] for word in wanted], pa.binary())
        if len(self._known) > REMEMBERED:  # words that came up again are likely to do so once more
            self._known = {word: self._known[word] for word in self._again}
            self._again = set()
        return ids


@lru_cache(maxsize=1)
def _encoder(name: str) -> _Encoder:
    return _Encoder(SparkFiles.get(name))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens.

    A document is its token ids without special tokens, and ``end_id``; a null
    text counts as empty.  Returns one row per piece: the document's id,
    ``start`` (ids of the document before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens`` (of the document,
    with the end), ``sequence_id`` and ``offset`` (in the sequence).  Sequences
    have no gaps and no padding: those shorter than ``length`` hold a power of
    two.  Rows that share an id are packed as documents of their own.

    ``tokenizer_path`` names a tokenizers file on the machine that starts the
    job; Spark sends it to the executors.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rsplit("/", 1)[-1]
    groups = max(1, docs.count() // GROUP_DOCUMENTS)

    def encode(batches):
        encoder = _encoder(name)
        for batch in batches:
            rows = max(1, batch.num_rows * BATCH_BYTES // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                ids = encoder([text or "" for text in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["id"], part["group"], ids], ["id", "group", "ids"])

    def arrange(key, table):
        dtype = _encoder(name).dtype
        ids = [np.append(np.frombuffer(x.as_buffer(), dtype), end_id).astype("<u4")
               for x in table["ids"]]
        rows = []
        for number, sequence in enumerate(pack([len(x) for x in ids], length)):
            offset = 0
            for row, start, size in sequence:
                rows.append((row, start, size, ids[row][start:start + size].tobytes(), len(ids[row]),
                             (key[0].as_py() << 32) + number, offset))
                offset += size
        row, *values = zip(*rows, strict=True)
        names = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.table([table["id"].take(pa.array(row)), *map(pa.array, values)], [id_col, *names])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.pmod(F.xxhash64(id_col), F.lit(groups)).alias("group"))
    id_type = given.schema["id"].dataType.simpleString()
    return (given.mapInArrow(encode, f"id {id_type}, group long, ids binary")
            .groupBy("group").applyInArrow(
                arrange, f"`{id_col}` {id_type}, start long, length long, ids binary, "
                         "doc_tokens long, sequence_id long, offset long"))
