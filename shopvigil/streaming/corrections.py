"""What the continuous monitors got wrong because of late lines.

A monitor can't wait for lines that come very late, so what it has published may
differ from the answer that the stored feeds give in the end.  The differences are
written as two tables per monitor: ``wrong`` rows to take back, and ``missed`` ones
to add.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvigil.plans.items import jobs as items_jobs
from shopvigil.plans.logins import jobs as logins_jobs
from shopvigil.plans.orders import jobs as orders_jobs
from shopvigil.plans.traffic import jobs as traffic_jobs
from shopvigil.streaming.monitors import monitor_results

#: The job over the stored feeds that each continuous monitor is held against.
FULL: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "hot_items": items_jobs.hot_items,
    "hot_urls": traffic_jobs.hot_urls,
    "login_fail_bursts": logins_jobs.login_fail_bursts,
    "login_fail_pairs": logins_jobs.login_fail_pairs,
    "order_pay_status": orders_jobs.order_pay_status,
}


def _write_differences(published: DataFrame, full: DataFrame, wrong: str, missed: str) -> None:
    """Write the rows that only one side has, as often as it has more of them; both are compared once."""
    more = (published.withColumn("_more", F.lit(1)).unionByName(full.withColumn("_more", F.lit(-1)))
            .groupBy(*full.columns).agg(F.sum("_more").alias("_more")).where("_more <> 0").persist())
    for path, times in ((wrong, F.col("_more")), (missed, -F.col("_more"))):
        (more.where(times > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), times)))
         .select(*full.columns).write.parquet(path))
    more.unpersist()


def write_corrections(spark: SparkSession, feeds: str, monitors: str, out: str) -> DataFrame:
    """Hold the results below ``monitors`` against the stored feeds; sizes of both and of their differences.

    The rows themselves go to ``<out>/wrong/<monitor>`` and ``<out>/missed/<monitor>``.
    """
    live, sizes = monitor_results(spark, feeds, monitors), []
    for name, job in FULL.items():
        full = job(spark, feeds)
        full.write.parquet(f"{out}/full/{name}")
        full = spark.read.parquet(f"{out}/full/{name}")
        published = live[f"{name}_stream"].select(full.columns)
        _write_differences(published, full, f"{out}/wrong/{name}", f"{out}/missed/{name}")
        sizes.append((name, published.count(), full.count(),
                      *(spark.read.parquet(f"{out}/{kind}/{name}").count() for kind in ("wrong", "missed"))))
    return spark.createDataFrame(
        sizes, "monitor string, live_rows long, full_rows long, wrong_rows long, missed_rows long")
