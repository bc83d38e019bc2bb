"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is on integers, so the result depends neither on the order of rows
nor on how they are spread.  Codebooks are fitted in rounds that move every entry
to the mean of its parts.  Few parts are compared with every entry:

* Vectors are cut into blocks, and each part position of a block gets a metric
  tree, built once for all rounds.  The *anchors hierarchy* grows it from the
  middle: points gather around anchors that lie far apart; the anchors' balls
  are merged upwards into larger ones and split downwards in the same way.  A
  ball keeps the number and the sum of its points.
* A round walks down with a list of the entries that may still be nearest to
  some point of a ball.  Balls hand their lists down, where they shrink.  Once
  one entry is left, it owns the ball, whose sums count for it as a whole.

Only sums per entry leave a task.  Spark adds them up, and the codebooks, whose
size is fixed, go back to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvigil.llm.components import checkpointed

#: Components of the vectors in one block, which a task holds at a time.
BLOCK_VALUES = 2**18
#: Points of a ball that isn't split further.
LEAF_POINTS = 48
#: Scaled components are held to this size, so that squared distances stay exact.
LIMIT = 2**24


class VectorCodes(NamedTuple):
    """Coded rows, and the final codebooks by part, entry and component."""

    rows: DataFrame
    codebooks: np.ndarray


def _squares(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return ((points - centre) ** 2).sum(-1)


def _anchored(points: np.ndarray, wanted: int) -> np.ndarray:
    """Number of the anchor nearest to each point; new anchors lie far from the others."""
    places = [0]
    owner = np.zeros(len(points), np.int64)
    away = _squares(points, points[0])
    while len(places) < wanted:
        far = int(away.argmax())
        if away[far] == 0:
            break
        # Points less than half as far from their anchor as the new one is stay there.
        near = np.flatnonzero(4 * away >= _squares(points[places], points[far])[owner])
        to_new = _squares(points[near], points[far])
        moves = to_new < away[near]
        owner[near[moves]], away[near[moves]] = len(places), to_new[moves]
        places.append(far)
    return owner


def _grow(points: np.ndarray, rows: np.ndarray) -> np.ndarray | tuple:
    """A tree over ``rows``: the rows of a leaf, or a pair of trees."""
    if len(rows) <= LEAF_POINTS:
        return rows
    owner = _anchored(points[rows], int(len(rows) ** 0.5))
    if not owner.any():
        return rows  # all points are equal
    groups = [rows[owner == anchor] for anchor in range(owner.max() + 1)]
    groups = [g for g in groups if len(g)]
    centres = np.stack([points[g].mean(0) for g in groups])
    radii = np.sqrt([_squares(points[g], c).max() for g, c in zip(groups, centres, strict=True)])
    sizes = np.array([len(g) for g in groups], float)
    trees = [_grow(points, g) for g in groups]
    while len(trees) > 1:
        reach = np.sqrt(_squares(centres[:, None], centres)) + np.maximum(radii[:, None], radii)
        np.fill_diagonal(reach, np.inf)
        best = reach.argmin(1)
        # All balls that fit each other best are merged at once.
        a = np.flatnonzero((best[best] == np.arange(len(trees))) & (best > np.arange(len(trees))))
        if not len(a):
            a = np.array([reach.min(1).argmin()])
        b = best[a]
        both = sizes[a] + sizes[b]
        middle = (centres[a] * sizes[a, None] + centres[b] * sizes[b, None]) / both[:, None]
        wide = np.maximum(np.sqrt(_squares(centres[a], middle)) + radii[a],
                          np.sqrt(_squares(centres[b], middle)) + radii[b])
        rest = np.setdiff1d(np.arange(len(trees)), np.concatenate([a, b]))
        trees = [trees[i] for i in rest] + [(trees[i], trees[j]) for i, j in zip(a, b, strict=True)]
        centres, radii = np.concatenate([centres[rest], middle]), np.concatenate([radii[rest], wide])
        sizes = np.concatenate([sizes[rest], both])
    return trees[0]


def _ball_type(width: int) -> np.dtype:
    """A ball: its points ``low`` to ``high`` in tree order, its parent, and what it caches."""
    return np.dtype([("part", "i4"), ("level", "i4"), ("up", "i4"), ("leaf", "?"), ("low", "i4"),
                     ("high", "i4"), ("radius", "f8"), ("total", "i8", (width,))])


def _balls(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Balls of the trees over all parts, by level, and the tree order of each part's points."""
    parts, width = vectors.shape[1:]
    orders, balls = [], []
    for part in range(parts):
        points = vectors[:, part]
        order, waiting, at = [], [(_grow(points, np.arange(len(points))), 0, -1)], 0
        while waiting:
            tree, level, up = waiting.pop()
            leaf = isinstance(tree, np.ndarray)
            balls.append([part, level, up, leaf, at, at, 0.0, None])
            if leaf:
                order.append(tree)
                at += len(tree)
                # A ball ends where its last leaf does.
                ball = balls[-1]
                while ball is not None:
                    ball[5] = at
                    ball = balls[ball[2]] if ball[2] >= 0 else None
            else:
                waiting += [(child, level + 1, len(balls) - 1) for child in tree]
        orders.append(np.concatenate(order))
        sorted_points = points[orders[-1]]
        for ball in reversed(balls):
            if ball[0] != part:
                break
            inside = sorted_points[ball[4]:ball[5]]
            ball[7] = inside.sum(0)
            ball[6] = np.sqrt(_squares(inside, ball[7] / len(inside)).max())
    table = np.array([tuple(ball) for ball in balls], _ball_type(width))
    by_level = np.argsort(table["level"], kind="stable")
    place = np.empty(len(table), np.int32)
    place[by_level] = np.arange(len(table))
    table = table[by_level]
    inner = table["up"] >= 0
    table["up"][inner] = place[table["up"][inner]]
    return table, np.stack(orders).astype(np.int32)


def _owners(balls: np.ndarray, points: np.ndarray, books: np.ndarray
            ) -> Iterator[tuple[np.ndarray, int | np.ndarray]]:
    """Each ball that one entry owns with that entry, and other leaves with an entry per point.

    ``points`` holds each part's points in tree order.  Of equally near entries the first counts.
    """
    gaps = np.sqrt(_squares(books[:, :, None], books[:, None]))
    open_ = np.ones((len(balls), books.shape[1]), bool)
    done = np.zeros(len(balls), bool)
    edges = np.searchsorted(balls["level"], np.arange(balls["level"].max() + 2))
    for low, high in zip(edges, edges[1:]):
        here = np.arange(low, high)
        if low:
            done[here] = done[balls["up"][here]]
            here = here[~done[here]]
            open_[here] = open_[balls["up"][here]]
        if not len(here):
            continue
        ball = balls[here]
        centres = ball["total"] / (ball["high"] - ball["low"])[:, None]
        away = np.where(open_[here], _squares(centres[:, None], books[ball["part"]]), np.inf)
        best = away.argmin(1)
        nearest = away[np.arange(len(here)), best][:, None]
        # An entry goes if every point within the radius is nearer to the best one.
        bound = 2 * ball["radius"][:, None] * gaps[ball["part"], best]
        open_[here] &= away - nearest <= bound + 1e-9 * (np.where(open_[here], away, 0) + bound + 1)
        owned = open_[here].sum(1) == 1
        done[here[owned]] = True
        for one, entry in zip(ball[owned], best[owned], strict=True):
            yield one, int(entry)
        for one, left in zip(ball[~owned & ball["leaf"]], open_[here][~owned & ball["leaf"]], strict=True):
            entries = np.flatnonzero(left)
            inside = points[one["part"], one["low"]:one["high"]]
            yield one, entries[_squares(inside[:, None], books[one["part"], entries]).argmin(1)]


def _blocks(dimension: int, parts: int, scale: int, vector_col: str):
    """Cuts a task's rows into blocks with their scaled vectors and trees."""
    width = -(-dimension // parts)
    size = max(BLOCK_VALUES // (parts * width), LEAF_POINTS)

    def block(table: pa.Table) -> pa.RecordBatch:
        vectors = scaled(np.stack(table[vector_col].to_numpy()), parts, scale)
        balls, order = _balls(vectors)
        rows = table.drop_columns([vector_col]).to_struct_array().combine_chunks()
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
             *[pa.array([x.tobytes()], pa.binary()) for x in (vectors.astype(np.int32), balls, order)]],
            ["rows", "vectors", "balls", "points"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            while sum(b.num_rows for b in waiting) >= size:
                table = pa.Table.from_batches(waiting)
                yield block(table.slice(0, size))
                waiting = table.slice(size).to_batches()
        if sum(b.num_rows for b in waiting):
            yield block(pa.Table.from_batches(waiting))

    return blocks


def scaled(vectors: np.ndarray, parts: int, scale: int) -> np.ndarray:
    """Integer components by vector, part and place; the last part is filled with zeros."""
    whole = np.clip(np.floor(vectors.astype(np.float64) * scale), -LIMIT, LIMIT).astype(np.int64)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts)))
    return whole.reshape(len(whole), parts, -1)


def _read(row: dict, parts: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Balls, tree orders and vectors of a stored block."""
    vectors = np.frombuffer(row["vectors"], np.int32).reshape(-1, parts, width).astype(np.int64)
    return (np.frombuffer(row["balls"], _ball_type(width)),
            np.frombuffer(row["points"], np.int32).reshape(parts, -1), vectors)


def _sums(books: np.ndarray):
    """Number and sum of the parts nearest to each entry, over all blocks of a task."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.shape
        count, total = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                balls, order, vectors = _read(row, parts, width)
                points = np.stack([vectors[order[part], part] for part in range(parts)])
                for ball, entry in _owners(balls, points, books):
                    part = ball["part"]
                    if isinstance(entry, int):
                        count[part, entry] += ball["high"] - ball["low"]
                        total[part, entry] += ball["total"]
                    else:
                        np.add.at(count[part], entry, 1)
                        np.add.at(total[part], entry, points[part, ball["low"]:ball["high"]])
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_pydict({
            "part": part, "entry": entry, "n": count[part, entry], "total": list(total[part, entry])})

    return sums


def _codes(books: np.ndarray):
    """Rows with their codes and errors."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = books.shape
        for batch in batches:
            for at, row in enumerate(batch.drop_columns(["rows"]).to_pylist()):
                balls, order, vectors = _read(row, parts, width)
                points = np.stack([vectors[order[part], part] for part in range(parts)])
                code = np.empty((len(vectors), parts), np.uint8)
                for ball, entry in _owners(balls, points, books):
                    code[order[ball["part"], ball["low"]:ball["high"]], ball["part"]] = entry
                error = _squares(vectors, books[np.arange(parts), code]).sum(1)
                given = batch.column("rows").slice(at, 1).flatten()
                yield pa.RecordBatch.from_arrays(
                    [*given.flatten(), pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error)],
                    [*[field.name for field in given.type], "code", "error"])

    return codes


def encode_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                   id_col: str = "vec_id", vector_col: str = "embedding") -> VectorCodes | None:
    """Fit codebooks to all vectors and code each vector by them.

    A component x counts as floor(``scale`` * x), held to +-``LIMIT``.  Vectors are
    cut into ``parts`` equal parts, the last one filled with zeros if need be.  A
    part's codebook starts as that part of the vectors with the smallest ids and
    is fitted in ``rounds``: each entry moves to the mean (rounded down) of the
    parts nearest to it, of equally near entries the first; one without parts stays.

    The rows keep their columns but for the vector, and get ``code``, one byte a
    part, and ``error``, the squared distances summed over the parts; columns with
    these names are replaced.  Left out are rows whose vector is null or empty,
    holds a null, NaN or infinite component, or isn't as long as the vector with the
    smallest id.  The result is None if no row is left.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    vector = F.col(f"`{vector_col}`")
    sound = vectors.drop(*{"code", "error"} - {id_col, vector_col}).where(
        (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    first = sound.select(F.col(f"`{id_col}`").alias("id"), vector.alias("vector")).orderBy(
        F.col("id").asc_nulls_last(), "vector")
    smallest = first.first()
    if smallest is None:
        return None
    dimension = len(smallest["vector"])
    sound = sound.where(F.size(vector) == dimension)
    start = first.where(F.size("vector") == dimension).limit(entries).collect()
    books = scaled(np.array([row["vector"] for row in start]), parts, scale).transpose(1, 0, 2).copy()

    given = sound.drop(vector_col).schema
    stored = f"rows array<{given.simpleString()}>, vectors binary, balls binary, points binary"
    blocks = checkpointed(sound.mapInArrow(_blocks(dimension, parts, scale, vector_col), stored))
    width = books.shape[2]
    for _ in range(rounds):
        sums = blocks.drop("rows").mapInArrow(_sums(books), "part long, entry long, n long, total array<long>")
        for row in sums.groupBy("part", "entry").agg(
                F.sum("n").alias("n"),
                F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).alias("total")).collect():
            books[row["part"], row["entry"]] = [total // row["n"] for total in row["total"]]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given)
    return VectorCodes(blocks.mapInArrow(_codes(books), f"{columns}, code binary, error long"), books)
