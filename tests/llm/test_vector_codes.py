"""Vector codes against comparing every part with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from shopvigil.llm.vector_codes import _balls, _owners, encode_vectors, scaled


def _codes(vectors: np.ndarray, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, errors and codebooks by brute force; vectors come in the order of their ids."""
    books = vectors[:entries].transpose(1, 0, 2).copy()
    for last in range(rounds + 1):
        away = ((vectors[:, :, None] - books[None]) ** 2).sum(3)
        codes = away.argmin(2)
        if last == rounds:
            return codes, away.min(2).sum(1), books
        for part in range(books.shape[0]):
            for entry in np.unique(codes[:, part]):
                inside = vectors[codes[:, part] == entry, part]
                books[part, entry] = inside.sum(0) // len(inside)


@pytest.mark.parametrize(("entries", "size", "parts"), [(64, 64, 16), (5, 10, 4), (200, 6, 2)])
def test_codes_equal_brute_force(spark, entries, size, parts):
    rng = np.random.default_rng(entries)
    vectors = (rng.normal(size=(40, size))[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, size)) * 0.1)
    vectors = vectors.astype(np.float32)
    vectors[500:1500] = vectors[3]  # a large group of copies
    vectors[1500:1600] = np.round(vectors[1500:1600])  # ties
    rows = [(i, [float(x) for x in v], "clash", "given") for i, v in enumerate(vectors)]
    odd = [None, [], [None] + [1.0] * (size - 1), [float("nan")] * size, [float("-inf")] * size, [1.0]]
    rows += [(9000 + i, v, "", "") for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string, points string").repartition(7)
    coded = encode_vectors(df, parts=parts, entries=entries)
    codes, errors, books = _codes(scaled(vectors, parts, 256), entries, 2)
    assert (coded.codebooks == books).all()
    got = coded.rows.collect()
    assert {r.vec_id: (bytes(r.code), r.error, r.points) for r in got} == {
        i: (bytes(code.tolist()), error, "given") for i, (code, error) in enumerate(zip(codes, errors, strict=True))}
    assert len(got) == 3000


def test_few_rows_and_null_ids(spark):
    schema = "vec_id long, embedding array<double>"
    assert encode_vectors(spark.createDataFrame([], schema)) is None
    assert encode_vectors(spark.createDataFrame([(1, None)], schema)) is None
    coded = encode_vectors(spark.createDataFrame([(None, [5.0] * 16), (2, [1.0] * 16), (2, [1.0] * 16)], schema))
    assert [(r.vec_id, set(r.code), r.error) for r in coded.rows.orderBy("vec_id").collect()] == [
        (None, {2}, 0), (2, {0}, 0), (2, {0}, 0)]


def test_most_points_are_owned_by_balls():
    """In clustered data whole balls are assigned, which is what the tree is for."""
    rng = np.random.default_rng(0)
    centres = rng.integers(-3000, 3000, (12, 1, 4))
    vectors = centres[rng.integers(0, 12, 4000)] + rng.integers(-20, 20, (4000, 1, 4))
    balls, order = _balls(vectors)
    found = list(_owners(balls, vectors[order[0], 0][None], centres.transpose(1, 0, 2)))
    whole = [ball["high"] - ball["low"] for ball, entry in found if isinstance(entry, int)]
    assert sum(whole) == 4000 and len(whole) < 100
