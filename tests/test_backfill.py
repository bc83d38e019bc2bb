"""Backfilling one day gives the rows of a full backfill, and touches no other day."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from shopvigil.plans.backfill import backfill
from tests.conftest import data_dir

DAY = dt.date(2026, 3, 4)


def _rows(spark, path):
    return Counter(tuple(map(str, row)) for row in spark.read.parquet(path).collect())


def test_day_written_alone_equals_the_full_run(spark, tmp_path):
    base, full, alone = data_dir("sf0.001"), str(tmp_path / "full"), str(tmp_path / "alone")
    names = {row["table_name"] for row in backfill(spark, base, full).collect()}
    assert len(names) == 10
    stored = {name: _rows(spark, f"{full}/{name}") for name in names}

    span = (DAY, DAY + dt.timedelta(days=1))
    summary = backfill(spark, base, alone, *span).collect()
    assert {row["day"] for row in summary} <= {DAY, None}
    for name in names:
        of_day = Counter({row: n for row, n in stored[name].items() if row[-1] in (str(DAY), "None")})
        assert of_day and _rows(spark, f"{alone}/{name}") == of_day, name

    backfill(spark, base, full, *span)
    for name in names:
        assert _rows(spark, f"{full}/{name}") == stored[name], name
