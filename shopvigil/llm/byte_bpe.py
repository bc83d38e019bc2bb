"""Byte-level BPE: texts to token ids and back, by a file of ranks.

A text is split by a pattern into short stretches.  A stretch that is a token
itself is found by a minimal perfect hash of the vocabulary; any other one is
merged from its bytes, always the pair of the lowest rank next, with a heap of
pairs over a linked list.
"""

from __future__ import annotations

import base64
import heapq
import struct
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contractions, then letters, digits or signs with one space before them, then white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Stretches whose ids a task remembers.
REMEMBERED = 700_000
#: Stands behind the last part of a piece; no token has this id.
_END = 2**31


class PerfectHash:
    """Gives each of ``n`` known keys its own place from 0 to ``n - 1``.

    Keys are dealt into ``n`` buckets.  The largest first, each bucket of two
    or more gets a seed that sends its keys to free places; keys alone in their
    bucket then take the places left over.
    """

    def __init__(self, keys: list[bytes]):
        self._size = len(keys)
        buckets: dict[int, list[tuple[int, int]]] = {}
        for index, key in enumerate(keys):
            digest = xxhash.xxh3_64_intdigest(key)
            buckets.setdefault(digest % self._size, []).append((digest, index))
        #: Per bucket a seed, or the place of its only key as a negative number.
        self._seeds = [0] * self._size
        self.order = [-1] * self._size
        free = None
        for bucket, members in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(members) > 1:
                seed, places = 0, []
                while not places:
                    seed += 1
                    for digest, _ in members:
                        place = self._place(digest, seed)
                        if self.order[place] >= 0 or place in places:
                            places = []
                            break
                        places.append(place)
            else:
                free = free or iter([at for at, index in enumerate(self.order) if index < 0])
                places = [next(free)]
                seed = ~places[0]
            self._seeds[bucket] = seed
            for place, (_, index) in zip(places, members, strict=True):
                self.order[place] = index

    def _place(self, digest: int, seed: int) -> int:
        return ((digest ^ seed * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 >> 32) % self._size

    def __call__(self, key: bytes) -> int:
        digest = xxhash.xxh3_64_intdigest(key)
        seed = self._seeds[digest % self._size]
        return ~seed if seed < 0 else self._place(digest, seed)


class ByteBpe:
    """Encodes and decodes texts by token ranks, which are also the ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._split = regex.compile(pattern).findall
        tokens = list(ranks)
        self._hash = PerfectHash(tokens)
        self._tokens = [tokens[i] for i in self._hash.order]
        self._ids = [ranks[token] for token in self._tokens]
        self._of_id = {rank: token for token, rank in ranks.items()}
        self._bytes = [ranks[bytes([value])] for value in range(256)]
        #: Two tokens that together are one: ``first << 32 | second`` to its rank.
        self._pairs = {ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
                       for token, rank in ranks.items() for cut in range(1, len(token))
                       if token[:cut] in ranks and token[cut:] in ranks}
        self._known: dict[str, bytes] = {}

    def find(self, piece: bytes) -> int | None:
        """Id of a piece that is a token itself."""
        place = self._hash(piece)
        return self._ids[place] if self._tokens[place] == piece else None

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece that isn't a token, merged from its bytes."""
        n, rank_of, push, pop = len(piece), self._pairs.get, heapq.heappush, heapq.heappop
        parts = [self._bytes[value] for value in piece]
        parts.append(_END)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        # Rank of each part's pair with the next one, as far as that is a token.
        ranks = [rank_of(a << 32 | b) for a, b in pairwise(parts)]
        heap = [rank * n + at for at, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, at = divmod(pop(heap), n)
            if ranks[at] != rank:
                continue  # one of the two parts has changed since
            gone, left = after[at], before[at]
            end = after[gone]
            parts[at], parts[gone], ranks[gone] = rank, -1, None
            after[at], before[end] = end, at
            ranks[at] = new = rank_of(rank << 32 | parts[end])
            if new is not None:
                push(heap, new * n + at)
            if left >= 0:
                ranks[left] = new = rank_of(parts[left] << 32 | rank)
                if new is not None:
                    push(heap, new * n + left)
        return [part for part in parts[:-1] if part >= 0]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, as little-endian unsigned 32-bit integers."""
        pieces, known = self._split(text), self._known
        for piece in set(pieces).difference(known):
            raw = piece.encode()
            whole = self.find(raw)
            ids = self.merge(raw) if whole is None else [whole]
            known[piece] = struct.pack(f"<{len(ids)}I", *ids)
        ids = np.frombuffer(b"".join(map(known.__getitem__, pieces)), "<u4")
        if len(known) > REMEMBERED:
            known.clear()
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self._of_id.__getitem__, ids.tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _bpe(name: str, pattern: str) -> ByteBpe:
    return ByteBpe(read_ranks(SparkFiles.get(name)), pattern)


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each whole text: id, ``n_tokens`` and ``ids``.

    ``ids`` holds the ids as little-endian unsigned 32-bit integers.  The rank
    file lies on the machine that starts the job; Spark sends it to the
    executors.  Text that spells a special token is ordinary text.  A null text
    counts as empty.
    """
    return _mapped(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("given")), ranks_path,
                   pattern, id_col, {"n_tokens": "long", "ids": "binary"},
                   lambda bpe, text: (len(ids := bpe.encode(text or "")), ids.tobytes()))


def decode_texts(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """Add to the rows of ``encode_texts`` the bytes that their ids stand for, as ``decoded``."""
    return _mapped(encoded.select(F.col(id_col).alias("id"), "n_tokens", F.col("ids").alias("given")),
                   ranks_path, SPLIT_PATTERN, id_col, {"ids": "binary", "decoded": "binary"},
                   lambda bpe, ids: (ids, bpe.decode(np.frombuffer(ids or b"", "<u4"))))


def _mapped(given: DataFrame, ranks_path: str, pattern: str, id_col: str, added: dict[str, str],
            convert) -> DataFrame:
    """Replace the column ``given`` by the values that ``convert`` returns for it."""
    given.sparkSession.sparkContext.addFile(ranks_path)
    name = ranks_path.rsplit("/", 1)[-1]
    others = [c for c in given.columns if c != "given"]

    def rows(batches):
        bpe = _bpe(name, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                values = zip(*[convert(bpe, x) for x in part["given"].to_pylist()], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*[part[c] for c in others],
                     *[pa.array(v, pa.int64() if t == "long" else pa.binary())
                       for v, t in zip(values, added.values(), strict=True)]],
                    [*[id_col if c == "id" else c for c in others], *added])

    types = {id_col if c == "id" else c: given.schema[c].dataType.simpleString() for c in others}
    return given.mapInArrow(rows, ", ".join(f"`{c}` {t}" for c, t in (types | added).items()))
