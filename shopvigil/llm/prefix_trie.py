"""What conversations have in common: the trie of their beginnings.

Conversations often start with the same turns.  Each distinct beginning is a node;
its parent is the beginning with one turn less.  A model that keeps what it has
computed for a beginning reads the shared text once.

A turn becomes an id of fixed width: a digest of its role and text, and the
length of the text, both big-endian.  A conversation is then a string of bytes,
and equal beginnings are equal prefixes.

1. Equal strings are counted once, and the distinct ones sorted by ranges, so a
   beginning shared by very many conversations is spread over tasks.
2. Each task cuts its stretch into blocks and inserts each block's strings into an
   *adaptive radix tree*: nodes grow from a sorted list over an index to a table
   as they gain children, and a path without forks is one node.  Only depths
   where a turn ends give trie nodes.
3. Beginnings that reach over a block's edge are found from the length of the
   common prefix of neighbouring blocks.  What only the first such block may count
   (the node itself) is told apart from what each adds, so their parts add up.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import md5
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvigil.llm.components import checkpointed

#: Bytes of a turn's id; the last four hold the length of its text.
WIDTH = 16
#: Strings, and bytes of strings, in one tree.
BLOCK_STRINGS = 20_000
BLOCK_BYTES = 2**24

_NODE = ("home long, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_bytes long, path_id binary, parent_home long, parent_conv_id long")


class PrefixTrie(NamedTuple):
    """Nodes of a trie, and the conversations that end at each (``path_id``, ``conv_id``)."""

    nodes: DataFrame
    ends: DataFrame


class RadixNode:
    """A node with its path from the parent in one piece, ``key[:end]`` in full.

    Children are found by their next byte: up to 16 in a sorted list, up to 48
    through an index of 256 places, more in a table of 256.
    """

    __slots__ = ("key", "end", "row", "layout", "bytes", "children")

    def __init__(self, key: bytes, end: int, row: int | None = None):
        self.key, self.end, self.row = key, end, row
        self.layout, self.bytes, self.children = 16, bytearray(), []

    def place(self, byte: int) -> int | None:
        """Place of the child for a byte."""
        if self.layout == 16:
            at = self.bytes.find(byte)
            return at if at >= 0 else None
        if self.layout == 48:
            return self.bytes[byte] - 1 if self.bytes[byte] else None
        return byte if self.children[byte] is not None else None

    def add(self, byte: int, child: RadixNode) -> None:
        if self.layout == 16 and len(self.children) == 16:
            index = bytearray(256)
            for at, known in enumerate(self.bytes):
                index[known] = at + 1
            self.layout, self.bytes = 48, index
        elif self.layout == 48 and len(self.children) == 48:
            table = [None if not at else self.children[at - 1] for at in self.bytes]
            self.layout, self.bytes, self.children = 256, bytearray(), table
        if self.layout == 16:
            at = bisect_left(self.bytes, byte)
            self.bytes.insert(at, byte)
            self.children.insert(at, child)
        elif self.layout == 48:
            self.children.append(child)
            self.bytes[byte] = len(self.children)
        else:
            self.children[byte] = child

    def below(self) -> list[RadixNode]:
        """Children in any order."""
        return self.children if self.layout < 256 else [c for c in self.children if c is not None]


def common_prefix(a: bytes, b: bytes, start: int = 0, end: int | None = None) -> int:
    """Length of the common prefix of two strings that agree up to ``start``."""
    end = min(len(a), len(b), len(a) if end is None else end)
    step = WIDTH
    while start < end and a[start:start + step] == b[start:start + step]:
        start, step = start + step, step * 2
    while step > 1:
        step //= 2
        if a[start:start + step] == b[start:start + step]:
            start += step
    return min(start, end)


def insert(root: RadixNode, key: bytes, row: int) -> None:
    """Add a string that the tree doesn't hold yet."""
    node = root
    while True:
        if len(key) == node.end:
            node.row = row
            return
        place = node.place(key[node.end])
        if place is None:
            node.add(key[node.end], RadixNode(key, len(key), row))
            return
        child = node.children[place]
        same = common_prefix(key, child.key, node.end + 1, child.end)
        if same < child.end:
            fork = RadixNode(key, same)
            fork.add(child.key[same], child)
            node.children[place] = child = fork
        node = child


def trie_nodes(block: int, keys: list[bytes], counts: list[int], convs: list[int], before: int, after: int,
               homes: np.ndarray) -> dict[str, list]:
    """Trie nodes of a block of sorted distinct strings.

    ``before`` and ``after`` are the turns that the first string shares with the
    block before, and the last one with the block after; -1 stands for no such
    block.  A node that reaches over an edge has a ``home``, the block where it
    starts, which ``homes`` gives for depths up to ``before``.
    """
    root = RadixNode(b"", 0)
    for row, key in enumerate(keys):
        insert(root, key, row)
    order = [(root, -1)]  # parents first
    for at, (node, _) in enumerate(order):
        order.extend((child, at) for child in node.below())

    out: dict[str, list] = {field.split()[0]: [] for field in _NODE.split(", ")}
    # Of each subtree: conversations, the smallest one, leaves, saved bytes, first and last row.
    sums = [[0, 2**63 - 1, 0, 0, len(keys), -1] for _ in order]
    tops: list[list[int]] = [[] for _ in order]  # its highest trie nodes
    for at in range(len(order) - 1, -1, -1):
        node, up = order[at]
        start = order[up][0].end // WIDTH if up >= 0 else -1
        n, least, leaves, saved, first, last = sums[at]
        if node.row is not None:
            n, least = n + counts[node.row], min(least, convs[node.row])
            first, last = min(first, node.row), max(last, node.row)
        below = tops[at]
        for depth in range(node.end // WIDTH, start, -1):
            continued = first == 0 and depth <= before
            reaches_on = last == len(keys) - 1 and depth <= after
            home = int(homes[depth]) if continued else block if reaches_on else None
            if not below and not reaches_on:
                leaves += 1
            if depth:
                text = int.from_bytes(node.key[depth * WIDTH - 4:depth * WIDTH])
                saved += (n if continued else n - 1) * text
            # A child that a block before has seen is counted there.
            children = len(below) - (first == 0 and depth < before)
            for child in below:
                if home is None:
                    out["parent_conv_id"][child] = least
                else:
                    out["parent_home"][child] = home
            below = [len(out["depth"])]
            ends = node.row is not None and depth * WIDTH == node.end
            for name, value in (("home", home), ("depth", depth), ("conv_id", least), ("n_convs", n),
                                ("n_children", children), ("n_leaves", leaves), ("saved_bytes", saved),
                                ("path_id", md5(node.key).digest() if ends else None),
                                ("parent_home", None), ("parent_conv_id", None)):
                out[name].append(value)
        if up >= 0:
            above = sums[up]
            sums[up] = [above[0] + n, min(above[1], least), above[2] + leaves, above[3] + saved,
                        min(above[4], first), max(above[5], last)]
            tops[up] += below
    return out


def _blocks(batches: Iterator[pa.RecordBatch], strings: int) -> Iterator[tuple[list, list, list]]:
    """A task's strings with counts and smallest conversations, in blocks of a bounded size."""
    keys, counts, convs, size = [], [], [], 0
    for batch in batches:
        for key, count, conv in zip(*(batch.column(c).to_pylist() for c in ("path", "n", "conv_id")), strict=True):
            if keys and (len(keys) >= strings or size + len(key) > BLOCK_BYTES):
                yield keys, counts, convs
                keys, counts, convs, size = [], [], [], 0
            keys.append(key)
            counts.append(count)
            convs.append(conv)
            size += len(key)
    if keys:
        yield keys, counts, convs


def _edges(strings: int):
    """First and last string of each block."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, (keys, _, _) in enumerate(_blocks(batches, strings)):
            yield pa.RecordBatch.from_pydict(
                {"task": [task], "number": [number], "first": [keys[0]], "last": [keys[-1]]})

    return edges


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns that each block's first string shares with the last one before it.

    ``through`` is how many of these all strings of the block have.
    """
    last = None
    for batch in batches:
        turns, through = [], []
        for row in batch.to_pylist():
            turns.append(-1 if last is None else common_prefix(last, row["first"]) // WIDTH)
            last = row["last"]
            through.append(min(turns[-1], common_prefix(row["first"], last) // WIDTH))
        yield pa.RecordBatch.from_pydict({
            "task": batch.column("task"), "number": batch.column("number"),
            "turns": pa.array(turns, pa.int64()), "through": pa.array(through, pa.int64())})


def node_homes(before: int, through: np.ndarray) -> np.ndarray:
    """Block in which each of the first ``before`` depths of a string starts.

    That is the last of the earlier blocks that doesn't have it ``through`` and through.
    """
    lowest = np.minimum.accumulate(through[::-1])
    return len(through) - 1 - np.searchsorted(-lowest, -np.arange(before + 1), side="right")


def _tries(strings: int, starts: dict[int, int], shared: np.ndarray, through: np.ndarray):
    """Builds the tree of each block; ``starts`` numbers a task's first block."""

    def tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}[kind])
                            for name, kind in (field.split() for field in _NODE.split(", "))])
        for number, block in enumerate(_blocks(batches, strings), starts.get(task, 0)):
            before = int(shared[number])
            after = int(shared[number + 1]) if number + 1 < len(shared) else -1
            nodes = trie_nodes(number, *block, before, after, node_homes(before, through[:number]))
            yield from pa.Table.from_pydict(nodes, schema).to_batches(max_chunksize=100_000)

    return tries


def _turn_id(message: Column) -> Column:
    """Id of a turn in hexadecimal digits."""
    role, text = (F.coalesce(message[name], F.lit("")) for name in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(digest, 1, 2 * (WIDTH - 4)), F.lpad(F.hex(F.octet_length(text)), 8, "0"))


def prefix_trie(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                message_col: str = "message", block_strings: int = BLOCK_STRINGS) -> PrefixTrie:
    """The trie over all beginnings of conversations.

    ``turns`` has a row per turn, whose ``message`` is a struct of ``role`` and
    ``text``; a null role or text counts as empty.  A row with a null message is
    no turn: it only tells that the conversation exists, with or without turns.
    Turns are ordered by ``turn``, null first, and equal ones by content.  Rows
    without a conversation are left out, and other columns are dropped.

    Each node has ``conv_id`` (the smallest conversation that starts with it;
    with ``depth``, its turns, that is unique), ``parent_conv_id`` (null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_bytes`` (each node's
    conversations but one times the bytes of its last text, summed over the
    subtree), and ``path_id``, which names the conversations in ``ends`` that end
    there (null if none does).  Without conversations there are no nodes.

    A tree holds up to ``block_strings`` different conversations.  The ids of one
    conversation, 16 bytes a turn, are put together in one task.
    """
    message = F.col(f"`{message_col}`")
    given = turns.where(F.col(f"`{conv_col}`").isNotNull()).select(
        F.col(f"`{conv_col}`").cast("long").alias("conv_id"),
        F.when(message.isNotNull(), F.struct(F.col(f"`{turn_col}`").alias("turn"), _turn_id(message).alias("id")))
        .alias("turn"))
    paths = checkpointed(given.groupBy("conv_id").agg(
        F.unhex(F.array_join(F.sort_array(F.collect_list("turn"))["id"], "")).alias("path")))
    distinct = paths.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    ordered = checkpointed(distinct.repartitionByRange("path").sortWithinPartitions("path"))

    edges = ordered.mapInArrow(_edges(block_strings), "task long, number long, first binary, last binary")
    shared = (edges.repartition(1).sortWithinPartitions("task", "number")
              .mapInArrow(_shared, "task long, number long, turns long, through long").collect())
    starts: dict[int, int] = {}
    for number, row in enumerate(shared):
        starts.setdefault(row["task"], number)
    nodes = checkpointed(ordered.mapInArrow(
        _tries(block_strings, starts, *(np.array([row[c] for row in shared], np.int64) for c in ("turns", "through"))),
        _NODE))

    # Nodes that reach over the edge of a block are added up, then named to their children.
    own = [field.split()[0] for field in _NODE.split(", ")]
    wide = nodes.where("home is not null").groupBy("home", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")],
        F.max("path_id").alias("path_id"), F.max("parent_home").alias("parent_home"),
        F.lit(None).cast("long").alias("parent_conv_id")).select(own)
    parents = wide.select(F.col("home").alias("parent_home"), (F.col("depth") + 1).alias("depth"),
                          F.col("conv_id").alias("parent"))
    inner = nodes.where("home is null and parent_home is null")
    outer = (nodes.where("home is null and parent_home is not null").unionByName(wide)
             .join(parents, ["parent_home", "depth"], "left").withColumn("parent_conv_id", F.col("parent")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "path_id"]
    return PrefixTrie(inner.select(columns).unionByName(outer.select(columns)),
                      paths.select(F.unhex(F.md5("path")).alias("path_id"), "conv_id"))
