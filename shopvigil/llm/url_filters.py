"""Allow and block rules for URLs, by a sorted range join.

A rule names a host and the start of a path, and covers all subdomains.  Host
names are turned round (``org.example.www``), so that a host's parents are
prefixes of it, and each URL looks for rules at its own host and each parent.
At one host, the paths under a rule form an interval of the sorted paths, and
intervals of two rules are nested or apart.

Rules and URLs of a host are merged in one sort.  Each rule brings the stack of
rules that are open where it starts; a URL takes the stack of the last rule
before it and finds the longest one that fits at its top.  Hosts with very many
URLs are swept in parts, each with all rules of the host.  Only built-in
DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: URLs of one host that are swept together, about.
SWEEP_ROWS = 100_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``; A to Z lower-cased."""
    return F.translate(F.regexp_extract(_behind_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_behind_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _behind_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _turned(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, "[.]")), ".")


def _sites(host: Column) -> Column:
    """The turned host and its parents."""
    labels = F.reverse(F.split(host, "[.]"))
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda n: F.array_join(F.slice(labels, F.lit(1), n), "."))


def _stacks(rules: DataFrame) -> DataFrame:
    """Per rule, all rules of its host that are open where it starts, the longest last."""
    rule = F.struct(F.length("path").alias("length"), "path", "verdict",
                    F.concat("host", "path").alias("rule"))
    # Of rules for the same place, a blocking one counts.
    rules = (rules.where("host is not null")
             .select(F.translate("host", _UPPER, _LOWER).alias("host"),
                     F.coalesce("path", F.lit("")).alias("path"), "verdict")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .select(_turned(F.col("host")).alias("site"), "path", rule.alias("open")))
    starts = rules.select("site", F.col("path").alias("start"), F.explode(F.transform(
        F.sequence(F.lit(0), F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n))).alias("path"))
    return (starts.join(rules, ["site", "path"])
            .groupBy("site", F.col("start").alias("path"))
            .agg(F.sort_array(F.collect_list("open")).alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Judge each URL by the longest rule ``(host, path, verdict)`` that fits it.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's.  Verdicts are ``allow`` and ``block``; without a rule that fits,
    ``default`` holds and ``rule`` is null.  Null URLs and those without
    ``://`` have an empty host and path and fit no rule.  Returns one row per
    page: id, ``host``, ``path``, ``rule`` and ``verdict``; other columns are dropped.
    """
    given = pages.select(F.col(id_col).alias("_id"), url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"))
    given = given.select("_id", F.coalesce("host", F.lit("")).alias("host"),
                         F.coalesce("path", F.lit("")).alias("path"))
    stacks = _stacks(rules)
    urls = (given.where("host <> ''").select("host", "path").distinct()
            .select("host", "path", F.explode(_sites(F.col("host"))).alias("site")))
    parts = (urls.groupBy("site").count().join(stacks.select("site").distinct(), "site")
             .select("site", F.ceil(F.col("count") / SWEEP_ROWS).alias("parts")))
    swept = (urls.join(parts, "site")
             .select("site", F.pmod(F.xxhash64("host", "path"), "parts").alias("part"), "path",
                     F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"), "host")
             .unionByName(stacks.join(parts, "site").select(
                 "site", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                 "path", "stack", F.lit(None).cast("string").alias("host"))))
    before = (Window.partitionBy("site", "part").orderBy("path", F.col("host").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fitting = (swept.withColumn("stack", F.last("stack", ignorenulls=True).over(before))
               .where("host is not null")
               .withColumn("fits", F.filter("stack", lambda x: F.startswith(F.col("path"), x["path"])))
               .where(F.size("fits") > 0)
               .withColumn("fit", F.element_at("fits", -1))
               .groupBy("host", "path")
               .agg(F.max_by("fit", F.struct(F.length("fit.rule"), "fit.verdict")).alias("fit")))
    return (given.join(fitting, ["host", "path"], "left")
            .select(F.col("_id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", F.lit(default)).alias("verdict")))
