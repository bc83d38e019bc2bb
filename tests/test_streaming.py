"""Continuous jobs: many micro-batches, stops, restarts and replays.

The stored table is cut into several files in arrival order; the stream
takes one file per micro-batch, is stopped part-way and restarted from its
checkpoint, and one batch is replayed as if the job had died after writing
its output but before committing it.  The result must still equal the
batch answer.
"""

from __future__ import annotations

import os
import random
import time

import pandas as pd
import pyarrow.parquet as pq
import pytest
from shopvigil.streaming.corrections import _write_differences
from tests.conftest import data_dir

TABLE_SET = "sf0.001"


def _cut(table: str, order: list[str], folder, pieces: int, seed: int | None = None) -> list[str]:
    """Write the table as ``pieces`` files in arrival order; return their paths.

    With ``seed`` the cut points are random instead of even.
    """
    data = pq.read_table(os.path.join(data_dir(TABLE_SET), f"{table}.parquet"))
    data = data.sort_by([(c, "ascending") for c in order])
    if seed is not None:
        cuts = sorted(random.Random(seed).sample(range(1, data.num_rows), pieces - 1))
        bounds = list(zip([0, *cuts], [*cuts, data.num_rows]))
        base = time.time() - 1000
        paths = []
        for i, (lo, hi) in enumerate(bounds):
            path = str(folder / f"{table}-{i:03d}.parquet.pending")
            pq.write_table(data.slice(lo, hi - lo), path)
            os.utime(path, (base + 10 * i, base + 10 * i))
            paths.append(path)
        return paths
    step = -(-data.num_rows // pieces)
    paths = []
    # The file source takes new files in modification-time order; space the
    # times out so arrival order is unambiguous.
    base = time.time() - 1000
    for i in range(pieces):
        path = str(folder / f"{table}-{i:03d}.parquet.pending")
        pq.write_table(data.slice(i * step, step), path)
        os.utime(path, (base + 10 * i, base + 10 * i))
        paths.append(path)
    return paths


def _release(paths: list[str]) -> None:
    for path in paths:
        os.rename(path, path[: -len(".pending")])


def _undo_last_commit(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def _state_rows(spark, ranking, root: str, name: str) -> int:
    folder = ranking.paths(root)[name]
    last = max(int(d.removeprefix("batch_id=")) for d in os.listdir(folder) if d.startswith("batch_id="))
    return spark.read.parquet(f"{folder}/batch_id={last}").count()


def test_differences_keep_copies_and_nulls(spark, tmp_path):
    published = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b")], "id long, name string")
    full = spark.createDataFrame([(1, None), (2, "a"), (2, "a"), (2, "a"), (3, None)], "id long, name string")
    wrong, missed = f"{tmp_path}/wrong", f"{tmp_path}/missed"
    _write_differences(published, full, wrong, missed)
    assert sorted(map(tuple, spark.read.parquet(wrong).collect())) == [(1, None), (3, "b")]
    assert sorted(map(tuple, spark.read.parquet(missed).collect())) == [(2, "a"), (2, "a"), (3, None)]
