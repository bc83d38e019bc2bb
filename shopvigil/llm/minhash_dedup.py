"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each tree of the forest is one sorted order of all signatures, by values that
this tree alone draws.  Two documents agree on each value with a probability
of their Jaccard similarity, so near duplicates share long prefixes and stand
next to each other.  Every document takes the neighbours that share at least
``MIN_PREFIX`` values with it as candidates, those with the longest common
prefix first.  How deep that reaches follows from the region: where few
documents share a prefix, all of them are candidates.  Documents in a crowd,
with more of these than neighbours, also meet under their rarest shingles, where
every similar pair is confirmed or already connected.

Documents with equal shingle sets meet before the forest, as one.  Candidates
that a compact sketch puts far below the limit are dropped, the rest confirmed
on whole shingle sets in two passes: first each document against its likeliest
partner, then the candidates that still lie in different groups.
"""

from __future__ import annotations

import hashlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvigil.llm.components import checkpointed, connected_components, local_components
from shopvigil.llm.words import mix, name_words, utf8_texts

#: Sorted orders, and the values that each sorts by.
TREES, DEPTH = 12, 10
#: Values that candidates share at least, and neighbours on one side in an order.
MIN_PREFIX, NEIGHBOURS = 3, 12
#: One-byte MinHashes in a sketch, and by how much their estimate may fall short.
SKETCH, SLACK = 128, 0.13
#: Neighbouring rows of an order whose candidates are confirmed together.
CHUNK_ROWS = 1024
#: Up to so many ids (8 bytes each) are sent to every executor.
BROADCAST_IDS = 200_000
#: Counters that tell rare shingles from frequent ones.
COUNTERS = 1 << 20
#: Documents under one rare shingle that are all compared pair by pair.
FEW = 24
#: Documents, and shingles of theirs, in each of the two blocks that meet in a cell, about.
CELL_ROWS, CELL_SHINGLES = 1000, 1 << 21
#: Shingles compared at once.
COLUMNS = 4096


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted names of each text's distinct runs of ``words`` words, A to Z lower-cased.

    A text with fewer words has one: the whole of them.  One without words has none.
    """
    split = [text.lower().split() for text in texts]  # bytes: A to Z only
    names = name_words(list(chain.from_iterable(split)))
    ends = np.cumsum([len(s) for s in split])
    runs = mix(names[:max(0, len(names) - words + 1)])
    for step in range(1, words):
        runs = mix(runs * np.uint64(3) + names[step:step + len(runs)])
    sets = []
    for end, words_here in zip(ends, split, strict=True):
        start = end - len(words_here)
        if len(words_here) >= words:
            found = np.unique(runs[start:end - words + 1])
        elif words_here:
            whole = hashlib.sha256(names[start:end].tobytes()).digest()
            found = np.frombuffer(whole[:8], np.uint64)
        else:
            found = np.empty(0, np.uint64)
        sets.append(found)
    return sets


_FACTORS, _FLIPS = mix(np.arange(1, 2 * (TREES * DEPTH + SKETCH) + 1, dtype=np.uint64)
                       ).astype(np.uint32).reshape(2, -1)
_FACTORS |= np.uint32(1)


def _minhashes(names: np.ndarray) -> np.ndarray:
    """The least value of a non-empty set under each hash function."""
    names = names.astype(np.uint32)
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(names), 256):
        values = names[at:at + 256, None] ^ _FLIPS
        values *= _FACTORS
        np.minimum(least, values.min(0), out=least)
    return least


def _signatures(shingle_words: int):
    """Per document: the size and digest of its set, its tree values and its sketch."""

    def rows(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = shingle_sets(utf8_texts(part["text"]), shingle_words)
                hashes = [_minhashes(s) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_pydict({
                    "id": part["id"],
                    "n_shingles": np.fromiter(map(len, sets), np.int64, len(sets)),
                    "digest": [hashlib.sha256(s.tobytes()).digest()[:16] if len(s) else None
                               for s in sets],
                    # Big-endian bytes sort like the numbers they hold.
                    "values": [None if h is None else h[:TREES * DEPTH].astype(">u4").tobytes()
                               for h in hashes],
                    "sketch": [None if h is None else h[TREES * DEPTH:].astype(np.uint8).tobytes()
                               for h in hashes]})

    return rows


_FOUND = "a long, b long, alike int, chunk long, tree int, values binary, sketch binary"


def _neighbours(limit: float, seams: bool = False):
    """Candidates in one stretch of a sorted order.

    A stretch also returns its first and last rows, as ``a`` with their values: they
    may have neighbours in the stretches next to it.  With ``seams`` the rows are those.
    """
    # One-byte values of different sets also agree by chance, once in 256.
    agreeing = (limit - SLACK) * SKETCH
    names = [column.split()[0] for column in _FOUND.split(", ")]

    def crowded(ids: np.ndarray, chunk: int) -> pa.RecordBatch:
        """Rows that may have more candidates than neighbours, as pairs with themselves."""
        return found(ids, ids, np.zeros(len(ids), np.int32), chunk)

    def found(a: np.ndarray, b: np.ndarray, alike: np.ndarray, chunk: int) -> pa.RecordBatch:
        none = pa.nulls(len(a))
        return pa.RecordBatch.from_arrays(
            [pa.array(a), pa.array(b), pa.array(alike.astype(np.int32)), pa.array(np.full(len(a), chunk)),
             none.cast(pa.int32()), none.cast(pa.binary()), none.cast(pa.binary())], names)

    def edge(rows: pa.Table) -> pa.RecordBatch:
        none = pa.nulls(rows.num_rows)
        rows = rows.combine_chunks().to_batches()[0]
        return pa.RecordBatch.from_arrays(
            [rows["id"], none.cast(pa.int64()), none.cast(pa.int32()), none.cast(pa.int64()),
             rows["tree"].cast(pa.int32()), rows["values"].cast(pa.binary()), rows["sketch"].cast(pa.binary())], names)

    def candidates(rows: pa.Table, old: int, chunk: int):
        n = rows.num_rows
        ids = rows["id"].to_numpy()
        values = np.frombuffer(b"".join(rows["values"].to_pylist()), ">u4").reshape(n, DEPTH)
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(n, SKETCH)
        tree = rows["tree"].to_numpy()
        shared = np.cumprod(values[1:] == values[:-1], axis=1).sum(1) * (tree[1:] == tree[:-1])
        prefix = shared
        for step in range(1, min(NEIGHBOURS, n - 1) + 1):
            if step > 1:
                prefix = np.minimum(prefix[:-1], shared[step - 1:])
            i = np.flatnonzero(prefix >= MIN_PREFIX)
            i = i[i + step >= old]  # rows before that have met already
            if step == NEIGHBOURS:
                yield crowded(np.unique(ids[np.concatenate([i, i + step])]), chunk)
            alike = (sketch[i] == sketch[i + step]).sum(1)
            i, alike = i[alike >= agreeing], alike[alike >= agreeing]
            x, y = ids[i], ids[i + step]
            yield found(np.maximum(x, y), np.minimum(x, y), alike, chunk)

    def rows(batches):
        last, chunk = None, -1 << 40 if seams else TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                table, old = pa.Table.from_batches([batch.slice(at, CHUNK_ROWS)]), 0
                if last is not None:
                    old, table = last.num_rows, pa.concat_tables([last, table])
                elif not seams:
                    yield edge(table.slice(0, NEIGHBOURS))
                yield from candidates(table, old, chunk)
                last, chunk = table.slice(max(0, table.num_rows - NEIGHBOURS)), chunk + 1
        if last is not None and not seams:
            yield edge(last)

    return rows


def _shingled(shingle_words: int):
    """The shingle set of each document."""

    def sets(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = shingle_sets(utf8_texts(part["text"]), shingle_words)
                yield pa.RecordBatch.from_pydict(
                    {"id": part["id"], "shingles": [s.tobytes() for s in found]})

    return sets


def _confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int,
               few: bool) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""

    def similar(key, pairs, known):
        sets = {i: np.frombuffer(s.as_buffer(), np.uint64)
                for i, s in zip(known["id"].to_pylist(), known["shingles"], strict=True)}
        good = []
        for a, b in zip(*[pairs[c].to_pylist() for c in "ab"], strict=True):
            both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            good.append(100 * both >= percent * (len(sets[a]) + len(sets[b]) - both))
        return pairs.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    # A chunk gets each set once, however many of its pairs ask for it.
    ends = pairs.select("chunk", F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = ends.select("id").distinct()
    known = (docs.join(F.broadcast(wanted) if few else wanted, "id", "left_semi")
             .mapInArrow(_shingled(shingle_words), "id long, shingles binary").join(ends, "id"))
    return (pairs.select("chunk", "a", "b").groupBy("chunk").cogroup(known.groupBy("chunk"))
            .applyInArrow(similar, "a long, b long"))


def _rare_shingles(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The rarest shingles of each document, so many that similar ones share one.

    Sets with ``percent`` hundredths in common share one of the first
    ``size - percent * size / 100 + 1`` in any order that holds for all sets.
    Shingles are ordered by how often their bucket occurs, then by name.
    """

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                names = np.concatenate(shingle_sets(utf8_texts(batch.slice(at, 1000)["text"]), shingle_words))
                total += np.bincount((names % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counted = docs.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(COUNTERS, np.int64)
    often[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    sent = docs.sparkSession.sparkContext.broadcast(often)

    def rarest(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = shingle_sets(utf8_texts(part["text"]), shingle_words)
                first = []
                for names in sets:
                    order = np.lexsort((names, sent.value[(names % np.uint64(COUNTERS)).astype(np.int64)]))
                    first.append(names[order[:len(names) + 1 + -percent * len(names) // 100]])
                sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                many = np.fromiter(map(len, first), np.int64, len(first))
                yield pa.RecordBatch.from_pydict({
                    "id": np.repeat(part["id"].to_numpy(), many), "size": np.repeat(sizes, many),
                    "shingle": np.concatenate(first).view(np.int64)})

    return docs.mapInArrow(rarest, "id long, size long, shingle long")


def _linked(percent: int):
    """Links that join all similar sets of one cell, each to the first of its group."""

    def links(cell: pa.Table) -> pa.Table:
        ids = cell["id"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in cell["shingles"]]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        _, column, many = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(sets)), sizes), many[column] > 1
        row, column = row[shared], (np.cumsum(many > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            low, high = np.searchsorted(column, [start, start + COLUMNS])
            has = np.zeros((len(sets), COLUMNS), np.float32)
            has[row[low:high], column[low:high] - start] = 1
            both += has @ has.T
        a, b = np.nonzero(100 * both >= percent * (sizes[:, None] + sizes - both))
        first = local_components(len(ids), a, b)
        apart = first != np.arange(len(ids))
        return pa.table({"a": ids[apart], "b": ids[first[apart]]})

    return links


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the group of each ``id``, which is the id itself if it has no links."""
    return (rows.join(groups.select("id", F.col("component_id").alias("group")), "id", "left")
            .withColumn("group", F.coalesce("group", "id")))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after more links."""
    if links.isEmpty():
        return groups
    return connected_components(
        groups.select(F.col("id").alias("a"), F.col("component_id").alias("b")).union(links))


def _crowd_links(docs: DataFrame, links: DataFrame, groups: DataFrame, shingle_words: int,
                 percent: int) -> DataFrame:
    """Links that join all similar documents of ``docs`` that lie in different groups.

    Similar documents meet under a rare shingle.  Where few share one, all of
    them are compared.  Where many do, each is compared with the one that has
    most links, as copies often hang on one original.  What this leaves apart is
    cut into blocks of a bounded size, and blocks that share a shingle are compared in full, once.
    """
    degrees = (links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id")
               .agg(F.count("*").alias("degree")))
    rare = checkpointed(_with_groups(_rare_shingles(docs, shingle_words, percent), groups)
                        .join(degrees, "id", "left").fillna(0, ["degree"]))
    mixed = (rare.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"),
        F.max(F.struct("degree", "id", "size", "group")).alias("hub")).where("low <> high"))
    lists = checkpointed(rare.join(mixed.select("shingle", "n", "hub"), "shingle"))

    fits = f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size) and x.group <> y.group"
    few = lists.where(F.col("n") <= FEW).select("shingle", "id", "size", "group")
    pairs = (few.alias("x").join(few.alias("y"), F.expr(f"x.shingle = y.shingle and x.id > y.id and {fits}"))
             .select("x.shingle", F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    to_hub = (lists.where(F.col("n") > FEW).select("shingle", F.struct("id", "size", "group").alias("x"),
                                                  F.col("hub").alias("y")).where(fits)
              .select(F.xxhash64("x.id").alias("shingle"), F.greatest("x.id", "y.id").alias("a"),
                      F.least("x.id", "y.id").alias("b")))
    pairs = checkpointed(pairs.union(to_hub).groupBy("a", "b").agg(F.min("shingle").alias("chunk")))
    n_pairs = pairs.count()
    pairs = pairs.withColumn("chunk", F.pmod("chunk", F.lit(n_pairs // CHUNK_ROWS + 1)))
    found = checkpointed(_confirmed(pairs, docs, shingle_words, percent, few=2 * n_pairs <= BROADCAST_IDS))

    many = lists.where(F.col("n") > FEW).select("shingle", "id", "n", "size").distinct()
    if many.isEmpty():
        return found
    many = checkpointed(_with_groups(many, _joined(groups, found)))
    mixed = many.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    many = checkpointed(many.join(mixed, "shingle", "left_semi"))
    if many.isEmpty():
        return found
    # A crowd's members share their most frequent shingle; that names the crowd, which is cut into blocks.
    member = many.groupBy("id").agg(F.max(F.struct("n", "shingle")).alias("most"), F.max("size").alias("size"))
    crowds = member.groupBy(F.col("most.shingle").alias("crowd")).agg(F.ceil(F.greatest(
        F.count("*") / CELL_ROWS, F.sum("size") / CELL_SHINGLES)).cast("long").alias("parts"))
    blocks = checkpointed(
        member.select("id", F.col("most.shingle").alias("crowd")).join(crowds, "crowd")
        .select("id", F.xxhash64("crowd", F.pmod(F.xxhash64("id"), F.col("parts"))).alias("block")))
    under = many.select("shingle", "id").join(blocks, "id").select("shingle", "block").distinct()
    cells = (under.select("shingle", F.col("block").alias("i")).join(under.select("shingle", F.col("block").alias("j")),
                                                                     "shingle")
             .where("i <= j").select("i", "j").distinct())
    placed = cells.select("i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block")).join(blocks, "block")
    sets = (docs.join(blocks.select("id"), "id", "left_semi").dropDuplicates(["id"])
            .mapInArrow(_shingled(shingle_words), "id long, shingles binary"))
    return found.union(placed.join(sets, "id").groupBy("i", "j").applyInArrow(_linked(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by similar word shingles.

    Two documents are linked if their sets of distinct ``shingle_words``-word
    shingles have at least ``percent`` hundredths of their union in common.
    Returns one row per row of ``docs``: its id, ``n_shingles`` (size of its
    set), ``component_id`` (smallest id reachable by links, itself included)
    and ``kept`` (it is that smallest id).

    Null texts and texts without words have no shingles and no links.  Rows
    that repeat an id should hold the same text; they get equal results.  A
    null id has no links, a null component and isn't kept.

    Every link returned is exact.  A pair at the limit of 0.85 is missed if
    none of the trees shows it or its sketch is far off: about once in 30,000.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = checkpointed(docs.mapInArrow(
        _signatures(shingle_words),
        "id long, n_shingles long, digest binary, values binary, sketch binary"))
    sound = signed.where("id is not null and digest is not null")
    classes = sound.groupBy("digest").agg(F.min(F.struct("id", "values", "sketch")).alias("first"))
    forest = (classes.select("first.*", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
              .withColumn("values", F.expr(f"substring(values, tree * {4 * DEPTH} + 1, {4 * DEPTH})"))
              .repartitionByRange("tree", "values", "id")
              .sortWithinPartitions("tree", "values", "id"))
    found = checkpointed(
        forest.mapInArrow(_neighbours(percent / 100), _FOUND).groupBy("a", "b", "tree", "values").agg(
            F.max("alike").alias("alike"), F.min("chunk").alias("chunk"), F.max("sketch").alias("sketch")))
    # A few rows for each partition of the forest.
    seams = (found.where("b is null").select("tree", "values", F.col("a").alias("id"), "sketch").repartition(1)
             .sortWithinPartitions("tree", "values", "id").mapInArrow(_neighbours(percent / 100, seams=True), _FOUND))
    candidates = checkpointed(found.where("b is not null").select("a", "b", "alike", "chunk").unionByName(
        seams.select("a", "b", "alike", "chunk")))
    crowded = candidates.where("a = b").select(F.col("a").alias("id"))
    candidates = candidates.where("a <> b")

    likeliest = (candidates.groupBy("a").agg(F.max(F.struct(
        "alike", (-F.col("b")).alias("b"), "chunk")).alias("m"))
        .select("a", (-F.col("m.b")).alias("b"), "m.chunk"))
    links = checkpointed(_confirmed(likeliest, docs, shingle_words, percent, few=False))
    groups = connected_components(links)
    for end in "ab":
        candidates = (candidates.join(groups.select(F.col("id").alias(end),
                                                    F.col("component_id").alias(f"group_{end}")),
                                      end, "left")
                      .withColumn(f"group_{end}", F.coalesce(f"group_{end}", end)))
    apart = checkpointed(candidates.where("group_a <> group_b").select("a", "b", "chunk"))
    n_apart = apart.count()
    if n_apart:
        more = _confirmed(apart, docs, shingle_words, percent, few=2 * n_apart <= BROADCAST_IDS)
        more = checkpointed(more)
        links, groups = links.union(more), _joined(groups, more)
    n_crowded = crowded.count()
    if n_crowded:
        # Sending few ids to the texts saves shuffling all of them.
        wanted = F.broadcast(crowded) if n_crowded <= BROADCAST_IDS else crowded
        groups = _joined(groups, checkpointed(_crowd_links(
            docs.join(wanted, "id", "left_semi"), links, groups, shingle_words, percent)))

    same = classes.select("digest", F.col("first.id").alias("first"))
    groups = same.join(groups, F.col("first") == F.col("id"), "left").select(
        "digest", F.coalesce("component_id", "first").alias("component_id"))
    return (signed.select("id", "n_shingles", "digest").join(groups, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))
