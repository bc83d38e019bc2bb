"""Near-duplicate vectors by an epsilon grid order join.

Two unit vectors have a cosine of at least ``c`` exactly if they lie within
``sqrt(2 - 2c)`` (epsilon) of each other.  Turning the space to its principal
axes keeps all distances, and the distance along a few leading axes never
exceeds the whole one.  The vectors are therefore sorted by the epsilon-wide
grid cell they fall in on the leading axes, and this sequence is cut into
blocks.  Pairs of blocks are joined by halving both again and again; parts
whose boxes on the leading axes lie further apart than epsilon are skipped.

Equal vectors are joined once, with their number as weight.  A pair of blocks
returns link counts and a spanning forest, never the pairs of a dense group.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvigil.llm.components import checkpointed, connected_components, local_components

#: Leading principal axes that carry the grid.
AXES = 8
#: Most vectors in a block, and in a part that is compared directly.
BLOCK_ROWS, PART_ROWS = 4096, 512
#: Most blocks that a task holds at a time, about.
CELL_BLOCKS = 64
#: Most numbers in the sample from which the axes are taken (any axes give the same links).
SAMPLE_NUMBERS = 1_000_000


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    # Scaled first, so that squares neither overflow nor vanish.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _axes(vectors: DataFrame, dimension: int) -> np.ndarray:
    """Principal axes of a bounded sample, the widest first."""
    sample = (vectors.orderBy(F.xxhash64("vector")).limit(max(2, SAMPLE_NUMBERS // dimension))
              .select("vector").toArrow())
    if sample.num_rows < 2:
        return np.eye(dimension)
    return np.linalg.eigh(np.cov(_unit(_matrix(sample["vector"])), rowvar=False))[1][:, ::-1]


def _cells(axes: np.ndarray, epsilon: float):
    """Adds each vector's grid cell on the leading axes."""

    def rows(batches):
        for batch in batches:
            if batch.num_rows:
                at = np.floor(_unit(_matrix(batch["vector"])) @ axes[:, :AXES] / epsilon)
                cells = pa.FixedSizeListArray.from_arrays(
                    pa.array(at.astype(np.int32).ravel()), at.shape[1]).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, cells],
                                                 [*batch.schema.names, "cell"])

    return rows


def _blocks(axes: np.ndarray):
    """Cuts each task's stretch of the sequence into blocks with their boxes."""

    def block(rows: pa.Table) -> pa.RecordBatch:
        vectors = _matrix(rows["vector"])
        at = _unit(vectors) @ axes[:, :AXES]
        return pa.RecordBatch.from_pydict({
            "block": [rows["id"][0].as_py()], "low": [at.min(0)], "high": [at.max(0)],
            "ids": [rows["id"].to_numpy().astype(np.int64).tobytes()],
            "weights": [rows["weight"].to_numpy().astype(np.int64).tobytes()],
            "vectors": [vectors.astype(np.float64).tobytes()
                        if vectors.dtype == np.float64 else vectors.tobytes()]})

    def rows(batches):
        waiting = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= BLOCK_ROWS:
                table = pa.Table.from_batches(waiting)
                whole = table.num_rows // BLOCK_ROWS * BLOCK_ROWS
                for at in range(0, whole, BLOCK_ROWS):
                    yield block(table.slice(at, BLOCK_ROWS))
                waiting = table.slice(whole).to_batches()
        if sum(b.num_rows for b in waiting):
            yield block(pa.Table.from_batches(waiting))

    return rows


def _near_parts(a: np.ndarray, b: np.ndarray, i: slice, j: slice, reach: float):
    """Parts of two sequences that may hold links, by halving the longer one."""
    gap = np.maximum(0, np.maximum(a[i].min(0) - b[j].max(0), b[j].min(0) - a[i].max(0)))
    if gap @ gap > reach:
        return
    if max(i.stop - i.start, j.stop - j.start) <= PART_ROWS:
        yield i, j
    elif i.stop - i.start >= j.stop - j.start:
        middle = (i.start + i.stop) // 2
        yield from _near_parts(a, b, slice(i.start, middle), j, reach)
        yield from _near_parts(a, b, slice(middle, i.stop), j, reach)
    else:
        middle = (j.start + j.stop) // 2
        yield from _near_parts(a, b, i, slice(j.start, middle), reach)
        yield from _near_parts(a, b, i, slice(middle, j.stop), reach)


def _join(axes: np.ndarray, dtype: type, cosine: float):
    """Links between blocks: per vector their weight and one linked vector."""
    # A little more than epsilon squared: rounding must not part linked vectors.
    reach = 2 - 2 * cosine + 1e-9

    def pair(ids, weights, units, same):
        at = [u @ axes[:, :AXES] for u in units]
        n = len(ids[0])
        links = [np.zeros(len(x), np.int64) for x in ids]
        ends = [], []
        for i, j in _near_parts(*at, slice(0, n), slice(0, len(ids[1])), reach):
            if same and j.start < i.start:
                continue  # the parts of one block meet once
            near = units[0][i] @ units[1][j].T >= cosine
            if same and i == j:
                np.fill_diagonal(near, False)
            if not near.any():
                continue
            links[0][i] += near @ weights[1][j]
            if not same:
                links[1][j] += near.T @ weights[0][i]
            elif i != j:
                links[0][j] += near.T @ weights[0][i]
            rows, columns = np.nonzero(near)
            size = i.stop - i.start
            label = local_components(size + j.stop - j.start, rows, columns + size)
            moved = np.flatnonzero(label != np.arange(len(label)))
            # A part's columns are numbered behind all rows of the first block.
            place = np.concatenate([np.arange(i.start, i.stop),
                                    np.arange(j.start, j.stop) + (0 if same else n)])
            ends[0].append(place[moved])
            ends[1].append(place[label[moved]])
        every = ids[0] if same else np.concatenate(ids)
        total = links[0] if same else np.concatenate(links)
        found = np.flatnonzero(total)
        label = local_components(len(every), *[np.concatenate([np.empty(0, np.int64), *e])
                                               for e in ends])
        return pa.RecordBatch.from_pydict({"id": every[found], "links": total[found],
                                           "near": every[label[found]]})

    def cell(pairs: pa.Table, blocks: pa.Table) -> pa.Table:
        known = {}
        for row in blocks.to_pylist():
            ids, weights = (np.frombuffer(row[c], np.int64) for c in ("ids", "weights"))
            known[row["block"]] = ids, weights, _unit(np.frombuffer(row["vectors"], dtype).reshape(len(ids), -1))
        found = [pair(*zip(known[a], known[b], strict=True), a == b)
                 for a, b in zip(*[pairs[c].to_pylist() for c in ("a", "b")], strict=True)]
        return pa.Table.from_batches(found)

    return cell


def grid_side(blocks: int) -> int:
    """Side of the grid that pairs of blocks are dealt out to.

    A block is copied to as many cells as the side has.  The side grows with the root of
    the number of blocks, and faster once a cell would hold more than ``CELL_BLOCKS``.
    """
    return max(1, ceil(sqrt(2 * blocks)), ceil(2 * blocks / CELL_BLOCKS))


def _links(distinct: DataFrame, dimension: int, cosine: float) -> DataFrame:
    """Links between different vectors of one length: per id their weight and one linked id."""
    dtype = np.float32 if "float" in distinct.schema["vector"].dataType.simpleString() else np.float64
    axes = _axes(distinct, dimension)

    epsilon = float(np.sqrt(2 - 2 * cosine)) or 1e-6
    schema = distinct.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    ordered = (distinct.mapInArrow(_cells(axes, epsilon), f"{schema}, cell array<int>")
               .repartitionByRange("cell", "id").sortWithinPartitions("cell", "id"))
    blocks = checkpointed(ordered.drop("cell").mapInArrow(
        _blocks(axes), "block long, low array<double>, high array<double>, ids binary, "
                       "weights binary, vectors binary"))

    # Blocks can only be near if their cells on the first axis touch.
    boxes = blocks.select(
        "block", "low", "high",
        F.floor(F.col("low")[0] / epsilon).alias("from"), F.floor(F.col("high")[0] / epsilon).alias("to"))
    left = boxes.select(F.struct("block", "low", "high").alias("a"),
                        F.explode(F.sequence("from", "to")).alias("cell"))
    right = boxes.select(F.struct("block", "low", "high").alias("b"),
                         F.explode(F.sequence(F.col("from") - 1, F.col("to") + 1)).alias("cell"))
    gap = F.aggregate(
        F.zip_with(F.arrays_zip("a.low", "a.high"), F.arrays_zip("b.low", "b.high"),
                   lambda x, y: F.pow(F.greatest(x["low"] - y["high"], y["low"] - x["high"],
                                                 F.lit(0.0)), F.lit(2.0))),
        F.lit(0.0), lambda total, x: total + x)
    pairs = (left.join(right, "cell").where("a.block <= b.block").where(gap <= epsilon**2 + 1e-9)
             .select(F.col("a.block").alias("block_a"), F.col("b.block").alias("block_b")).distinct())
    # Pairs go to the cell of their blocks' places, so a cell needs each of its blocks once.
    side = F.lit(grid_side(blocks.count()))
    places = [F.pmod(F.xxhash64(c), side) for c in ("block_a", "block_b")]
    dealt = checkpointed(pairs.select(F.least(*places).alias("x"), F.greatest(*places).alias("y"),
                                      F.col("block_a").alias("a"), F.col("block_b").alias("b")))
    needed = (dealt.select(F.col("x").alias("i"), F.col("y").alias("j"), F.explode(F.array("a", "b")).alias("block"))
              .distinct()
              .join(blocks.select("block", "ids", "weights", "vectors"), "block"))
    return checkpointed(dealt.groupBy("x", "y").cogroup(needed.groupBy("i", "j")).applyInArrow(
        _join(axes, dtype, cosine), "id long, links long, near long"))


def near_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """Links of at least ``cosine`` between vectors, and the groups they form.

    Returns one row per vector: its id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (it is that smallest id).  The cosine is taken in
    double precision.  Vectors that are null, empty or all zeros, or that hold a
    null, NaN or infinite component, have no links, nor has a row without an id
    (its component is null, and it isn't kept).  Only vectors of one length are compared.
    Rows with equal ids count as vectors of their own.
    """
    if not 0 < cosine <= 1:
        raise ValueError("cosine must be above 0 and at most 1")
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    sound = given.where(
        F.col("id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    distinct = sound.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    distinct = checkpointed(distinct.select("id", "weight", "vector"))
    found = sound.sparkSession.createDataFrame([], "id long, links long, near long")
    # Vectors of different lengths can't be compared; a table has one length as a rule.
    for row in distinct.groupBy(F.size("vector").alias("n")).count().where("count > 1").collect():
        found = found.union(_links(distinct.where(F.size("vector") == row["n"]), row["n"], cosine))

    groups = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (distinct.join(links, "id", "left").join(groups, "id", "left")
               .select("vector", "weight", F.coalesce("links", F.lit(0)).alias("links"),
                       F.coalesce("component_id", "id").alias("component_id")))
    return (given.join(classes, "vector", "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("id").isNull(), 0)
                    .otherwise(F.coalesce(F.col("weight") - 1 + F.col("links"), F.lit(0)))
                    .cast("long").alias("n_links"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))
