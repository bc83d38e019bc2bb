"""Log files read as text: one row per line, split across tasks by Spark.

``read_log_lines`` yields ``log_file`` and ``line``; only a line feed ends a line.  Spark's text source
splits large files between tasks, so lines carry no number; when line order
within a file matters (late-line reports, per-file watermarks), the shipper
that lands logs should number them, as the ``access_lines`` table does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` with the file it came from."""
    return spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_path").alias("log_file"),
                                        F.col("value").alias("line"))

