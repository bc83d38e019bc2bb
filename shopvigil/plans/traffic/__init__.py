"""Rankings and traffic figures over web access logs.

Hits are well-formed log lines of any method.  URLs are keys verbatim (query
string, case and percent-encoding included); addresses are compared as
written.  Windows last one minute and slide by five seconds unless stated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvigil.functions.report import URLS_LINE, URLS_RULE, URLS_TIME_LABEL, leaderboard
from shopvigil.operators.ranking import windowed_top_n
from shopvigil.operators.sequences import with_next
from shopvigil.operators.sessions import with_session_start
from shopvigil.operators.durations import to_micros
from shopvigil.operators.windows import window_counts, windows_by_key
from shopvigil.plans.ingest import parse_access


def _hits(raw: DataFrame, *columns: str) -> DataFrame:
    """Time and ``columns`` of each well-formed line; lines need no file or number."""
    return parse_access(raw, well_formed=True).select(*columns, "ts")


def url_window_counts(raw: DataFrame, size: str = "1 minute", slide: str = "5 seconds",
                      key: str = "url", count_name: str = "hit_count") -> DataFrame:
    """Hits of every key (url by default) in every sliding window."""
    return window_counts(_hits(raw, key), [key], size=size, slide=slide, count_name=count_name)


def hot_urls(raw: DataFrame, n: int = 5, size: str = "1 minute", slide: str = "5 seconds",
             key: str = "url") -> DataFrame:
    """Top ``n`` keys by hits per window, ties by key bytes ascending."""
    return rank_hits(_hits(raw, key), n, size, slide, key)


def rank_hits(hits: DataFrame, n: int = 5, size: str = "1 minute", slide: str = "5 seconds",
              key: str = "url") -> DataFrame:
    """Top ``n`` keys by typed ``hits`` per sliding window."""
    counts = window_counts(hits, [key], size=size, slide=slide, count_name="hit_count")
    return windowed_top_n(counts, key, "hit_count", n)


def hot_ips(raw: DataFrame, n: int = 5, size: str = "1 minute",
            slide: str = "5 seconds") -> DataFrame:
    """The per-address reading of the traffic ranking."""
    return hot_urls(raw, n, size, slide, key="ip")


def hot_urls_report(raw: DataFrame, n: int = 5, size: str = "1 minute",
                    slide: str = "5 seconds") -> DataFrame:
    """The printed leaderboard block of each ranked window."""
    ranked = hot_urls(raw, n, size, slide)
    return leaderboard(ranked, "url", "hit_count", URLS_RULE, URLS_TIME_LABEL, URLS_LINE)


def busy_ips(raw: DataFrame, threshold: int = 30, size: str = "1 minute",
             slide: str = "5 seconds") -> DataFrame:
    """Addresses with at least ``threshold`` hits in a window, with distinct URLs.

    Hits are counted per pane, address and URL, partitioned by address and hour
    and expanded into windows inside the task, so both the hit count and the
    distinct URLs of an address's window are computed where its panes live.
    """
    size_us, slide_us = to_micros(size), to_micros(slide)
    hits = _hits(raw, "ip", "url")
    micros = F.unix_micros("ts")
    panes = hits.groupBy((micros - F.pmod(micros, F.lit(slide_us))).alias("_pane"), "ip", "url").agg(
        F.count(F.lit(1)).alias("_n"))
    per_ip = windows_by_key(panes, ["ip"], size_us, slide_us).groupBy("ip", "_block", "_end").agg(
        F.sum("_n").alias("hit_count"), F.count_distinct("url").alias("distinct_urls"))
    return per_ip.where(F.col("hit_count") >= threshold).select(
        F.timestamp_micros("_end").alias("window_end"), "ip", "hit_count", "distinct_urls")


def site_traffic(raw: DataFrame, size: str = "1 minute", slide: str = "5 seconds") -> DataFrame:
    """Hits, distinct URLs and distinct addresses per window, all exact.

    Every hit counts for three keys: its URL, its address and all traffic.  They
    are counted per pane, partitioned by key and expanded into windows inside
    the task, where each window sees a key once; counting keys by kind then
    gives the distinct values, and the count of all traffic the hits.
    """
    size_us, slide_us = to_micros(size), to_micros(slide)
    micros = F.unix_micros("ts")
    keys = F.array(*[F.struct(F.lit(kind).alias("_kind"), value.alias("_value")) for kind, value in
                     (("url", F.col("url")), ("ip", F.col("ip")), ("all", F.lit("")))])
    panes = (_hits(raw, "url", "ip")
             .select((micros - F.pmod(micros, F.lit(slide_us))).alias("_pane"), F.inline(keys))
             .groupBy("_pane", "_kind", "_value").agg(F.count(F.lit(1)).alias("_n")))
    per_key = (windows_by_key(panes, ["_kind", "_value"], size_us, slide_us)
               .groupBy("_kind", "_value", "_block", "_end").agg(F.sum("_n").alias("_n")))
    return per_key.groupBy("_end").agg(
        F.sum(F.when(F.col("_kind") == "all", F.col("_n"))).alias("hits"),
        F.count_if(F.col("_kind") == "url").alias("distinct_urls"),
        F.count_if(F.col("_kind") == "ip").alias("distinct_ips")).select(
            F.timestamp_micros("_end").alias("window_end"), "hits", "distinct_urls", "distinct_ips")


def approx_hot_urls(raw: DataFrame, n: int = 5, size: str = "1 minute", slide: str = "5 seconds") -> DataFrame:
    """Top ``n`` URLs per window with estimates of their hits, for readers that allow an error.

    The estimates are exact: counts are combined before the shuffle, so that even very many
    URLs cost no more than a summary of them would.
    """
    return hot_urls(raw, n, size, slide).withColumnRenamed("hit_count", "est_count")


def crawler_sessions(raw: DataFrame, gap: str = "30 minutes", min_urls: int = 20, min_minutes: int = 3,
                     evenness: int = 2) -> DataFrame:
    """Sessions of addresses that ask for many URLs at a steady rate.

    A session's minutes are counted from its first request.  It is steady if no
    minute holds more than ``evenness`` times the average of all its minutes.
    Every request counts for its minute and for its URL, so both are summed up in one
    shuffle, however many requests a single session has.
    """
    visits = with_session_start(_hits(raw, "ip", "url"), ["ip"], gap)
    minute = F.floor((F.unix_micros("ts") - F.unix_micros("session_start")) / 60_000_000)
    keys = F.array(F.struct(minute.alias("minute"), F.lit(None).cast("string").alias("url")),
                   F.struct(F.lit(None).cast("long").alias("minute"), F.col("url")))
    counted = (visits.select("ip", "session_start", "ts", F.inline(keys))
               .groupBy("ip", "session_start", "minute", "url")
               .agg(F.count("*").alias("n"), F.max("ts").alias("last")))
    per_minute = F.when(F.col("minute").isNotNull(), F.col("n"))
    sessions = counted.groupBy("ip", "session_start").agg(
        F.max("last").alias("session_end"), (F.max("minute") + 1).alias("minutes"),
        F.sum(per_minute).alias("requests"), F.count("url").alias("distinct_urls"), F.max(per_minute).alias("most"))
    steady = F.col("most") * F.col("minutes") <= evenness * F.col("requests")
    return sessions.where((F.col("distinct_urls") >= min_urls) & (F.col("minutes") >= min_minutes) & steady).select(
        "ip", "session_start", "session_end", "minutes", "requests", "distinct_urls")


def percent_decoded(value: Column) -> Column:
    """A URL-encoded value as text, or null if an escape or the UTF-8 is broken.

    The value becomes the hexadecimal digits of its bytes: those of escapes as they
    stand, those of other text by encoding it.
    """
    parts = F.split(F.replace(value, F.lit("+"), F.lit(" ")), "%")
    digits = F.concat(F.hex(F.get(parts, F.lit(0))), F.array_join(F.transform(
        F.slice(parts, 2, F.size(parts)),
        lambda part: F.concat(F.substring(part, 1, 2), F.hex(F.substr(part, F.lit(3))))), ""))
    sound = ~value.rlike("%(?![0-9A-Fa-f]{2})")
    return F.when(sound, F.try_validate_utf8(F.unhex(digits).cast("string")))


def search_terms_daily(raw: DataFrame, prefix: str = "/search?", parameter: str = "q=") -> DataFrame:
    """Searches and searching addresses per UTC day and term.

    The term is decoded, in lower case and without spaces around it, so that
    spellings of one term count together.  Searches without a readable term don't count.
    """
    searches = _hits(raw, "url", "ip").where(F.startswith("url", F.lit(prefix)))
    given = F.get(F.filter(F.split(F.substr("url", F.lit(len(prefix) + 1)), "&"),
                           lambda part: F.startswith(part, F.lit(parameter))), F.lit(0))
    term = percent_decoded(F.substr(given, F.lit(len(parameter) + 1)))
    return (searches.select(F.to_date("ts").alias("search_date"), F.trim(F.lower(term)).alias("term"), "ip")
            .where(F.col("term") != "").groupBy("search_date", "term")
            .agg(F.count("*").alias("searches"), F.count_distinct("ip").alias("clients")))


def page_flow(raw: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """For each page, the pages that the same addresses ask for next within ``gap``.

    ``share`` is the part of the page's requests that go on to the other page; what
    is missing to one ended there.
    """
    page = F.substring_index("url", "?", 1)
    requests = parse_access(raw, well_formed=True).select(
        "ip", "ts", F.struct("log_file", "line_no").alias("place"), page.alias("page"))
    steps = with_next(requests, ["ip"], seq="place", payload=["page"])
    soon = F.unix_micros("next.ts") - F.unix_micros("event.ts") < to_micros(gap)
    ends = F.col("event.page").alias("from_page"), F.when(soon, F.col("next.page")).alias("to_page")
    moves = steps.groupBy(*ends).agg(F.count("*").alias("moves"))
    hits = F.sum("moves").over(Window.partitionBy("from_page"))
    return (moves.withColumn("from_hits", hits).where(F.col("to_page").isNotNull())
            .withColumn("share", F.col("moves") / F.col("from_hits")))
