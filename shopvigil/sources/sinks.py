"""Result sinks: labelled outputs and tables partitioned by day.

Monitors print nothing; their results are written as tables.  A label column
marks which output a row belongs to (``warning``, ``pay order``, ``timeout
order``) so one table can hold several outputs of a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WARNING_LABEL = "warning"


def labelled(results: DataFrame, label: str) -> DataFrame:
    """``results`` with a leading ``label`` column."""
    return results.select(F.lit(label).alias("label"), *results.columns)


def write_table(results: DataFrame, path: str, day_of: str | None = None,
                mode: str = "overwrite") -> None:
    """Write ``results`` as Parquet, partitioned by the UTC day of ``day_of``.

    With a day column, rewriting replaces only the days present in
    ``results`` (dynamic partition overwrite).
    """
    if day_of is None:
        results.write.mode(mode).parquet(path)
        return
    (results.withColumn("day", F.to_date(F.col(day_of))).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
