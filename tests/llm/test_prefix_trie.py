"""The trie over conversations against plain counting, however it is cut into blocks."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from shopvigil.llm.prefix_trie import RadixNode, common_prefix, insert, prefix_trie

SCHEMA = "conv_id long, turn long, message struct<role string, text string>, depth string, home string"


def _trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    """Every node with its sums and the conversations that end there."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        children[path[:-1]] += bool(path)
    for path, of in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(of) - 1) * len(path[-1][1].encode()) if path else 0
    return {(min(of), len(path), min(members[path[:-1]]) if path else None, len(of), children[path], leaves[path],
             saved[path], tuple(sorted(c for c in of if len(conversations[c]) == len(path))))
            for path, of in members.items()}


def _nodes(trie) -> set[tuple]:
    ends = defaultdict(list)
    for row in trie.ends.collect():
        ends[bytes(row.path_id)].append(row.conv_id)
    rows = trie.nodes.collect()
    found = {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes,
              tuple(sorted(ends[bytes(r.path_id)])) if r.path_id else ()) for r in rows}
    assert len(found) == len(rows)
    return found


def _conversations(seed: int) -> dict[int, list[tuple]]:
    """Made-up chats with shared beginnings, copies, one very long chat and one without turns."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", ""]), rng.choice(["", "a", "é", "hello there", "b" * 300]))
    stems = [[turn() for _ in range(rng.randint(0, 6))] for _ in range(8)]
    chats = {i: rng.choice(stems)[:rng.randint(0, 6)] + [turn() for _ in range(rng.randint(0, 3))]
             for i in range(200)}
    long = [turn() for _ in range(700)]
    return chats | {-7: [], 500: long, 501: long, 502: long[:650] + [("user", "x")]} | dict.fromkeys(
        range(600, 700), stems[0])


@pytest.mark.parametrize(("strings", "partitions"), [(20_000, 1), (7, 1), (1, 3), (5, 9)])
def test_trie_of_conversations(spark, strings, partitions):
    chats = _conversations(strings)
    rows = [(conv, at, turn, "clash", "clash") for conv, turns in chats.items() for at, turn in enumerate(turns)]
    rows += [(conv, None, None, "clash", "clash") for conv in chats] + [(None, 1, ("user", "lost"), "", "")]
    random.Random(1).shuffle(rows)
    kept = {name: spark.conf.get(name) for name in
            ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        trie = prefix_trie(spark.createDataFrame(rows, SCHEMA), block_strings=strings)
        assert _nodes(trie) == _trie(chats)
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)


def test_nulls_ties_and_empty_tables(spark):
    assert _nodes(prefix_trie(spark.createDataFrame([], SCHEMA))) == set()
    # A null order comes first, a null role or text is empty, and equal rows are turns of their own.
    rows = [(1, 2, ("b", "x")), (1, None, (None, "first")), (1, 3, ("b", None)), (1, 3, ("b", None)),
            (2, 0, ("", "first")), (2, 1, ("b", "x")), (2, 1, ("b", ""))]
    chats = {1: [("", "first"), ("b", "x"), ("b", ""), ("b", "")], 2: [("", "first")]}
    got = _nodes(prefix_trie(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)))
    tied = [[("b", "x"), ("b", "")], [("b", ""), ("b", "x")]]
    assert got in [_trie(chats | {2: chats[2] + end}) for end in tied]


def test_radix_nodes_grow_and_keep_every_string():
    rng = random.Random(5)
    keys = sorted({bytes(rng.choices(range(256), k=2)) + bytes(14) for _ in range(3000)} | {b""})
    root, layouts, found, waiting = RadixNode(b"", 0), set(), [], []
    for row, key in enumerate(rng.sample(keys, len(keys))):
        insert(root, key, row)
    waiting = [root]
    while waiting:
        node = waiting.pop()
        layouts.add(node.layout)
        waiting += node.below()
        if node.row is not None:
            found.append(node.key[:node.end])
    assert sorted(found) == keys and layouts == {16, 48, 256}
    assert common_prefix(b"a" * 100, b"a" * 77 + b"b" * 50) == 77 and common_prefix(b"", b"a") == 0
