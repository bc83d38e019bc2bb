"""Event-sequence detection per key: consecutive pairs, followed-by with a
deadline, and failure bursts with never-cancelled timers.

Events of a key are ordered by ``(ts, seq)``, where ``seq`` is a unique
arrival number that breaks ties within the same second.

Skew.  A single key (an attacked account, a crawler) may hold a large share of
all events, so no operator here puts a whole key into one task.  A key's
history is cut into time buckets (five minutes by default) and the windows run per
``(key, bucket)``.  What crosses a bucket boundary is handled exactly:

* next-event lookups (pairs, followed-by) use a per-bucket summary -- one row
  per key and bucket -- that is ranked per key to find the first event of a
  later bucket; a hot key contributes one summary row per bucket, not per
  event.  Events are shuffled once, as whole structs, so the window and the
  summary read the same shuffle and the input is scanned once;
* bursts look back and ahead by at most one horizon, so the few events within
  one horizon of a boundary are copied into the neighbouring bucket as
  context rows.

All frames are running frames (``unboundedPreceding`` to an offset), which
Spark evaluates incrementally; "the next matching event" is a running minimum
in descending order rather than a frame ending at ``unboundedFollowing``,
which would be quadratic per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvigil.operators.durations import to_micros

DEFAULT_BUCKET = "5 minutes"


def _bucket_of(t_us: Column, bucket_us: int) -> Column:
    """Bucket number of an epoch-microsecond time (floor division, exact)."""
    return ((t_us - F.pmod(t_us, F.lit(bucket_us))) / F.lit(bucket_us)).cast("bigint")


def _prepare(events: DataFrame, keys: Sequence[str], ts: str, seq: str,
             flags: dict[str, Column], payload: Sequence[str], bucket_us: int) -> DataFrame:
    present = F.col(ts).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    cols = [*keys, F.col(ts), F.col(seq), *[F.col(p) for p in payload if p not in (*keys, ts, seq)]]
    cols += [F.coalesce(c, F.lit(False)).alias(name) for name, c in flags.items()]
    ev = events.where(present).select(*cols)
    ev = ev.withColumn("_t", F.unix_micros(F.col(ts)))
    return ev.withColumn("_bucket", _bucket_of(F.col("_t"), bucket_us))


def _event_struct(ts: str, seq: str, payload: Sequence[str], flags: Sequence[str]) -> Column:
    """Ordering struct: time, then arrival number, then the carried fields."""
    fields = ["_t", seq, ts, *[p for p in payload if p not in (ts, seq)], *flags]
    return F.struct(*[F.col(f) for f in dict.fromkeys(fields)])


def _by_bucket(ev: DataFrame, keys: Sequence[str], event: Column) -> DataFrame:
    """Events as structs ``_e``, partitioned by key and bucket.

    Both users of the result need the same columns, so Spark reuses the shuffle.
    """
    return ev.select(*keys, "_bucket", event.alias("_e")).repartition(*keys, "_bucket")


def consecutive_pairs(events: DataFrame, keys: Sequence[str], first: Column, second: Column,
                      within: str | int, ts: str = "ts", seq: str = "seq",
                      payload: Sequence[str] = (), bucket: str | int = DEFAULT_BUCKET) -> DataFrame:
    """Each event matching ``first`` whose very next event of the same key
    matches ``second``, less than ``within`` later.

    Any event of the key in between breaks the pair; events of other keys do
    not.  Pairs overlap.  Returns ``keys`` plus ``first`` and ``second``
    structs holding ``ts``, ``seq`` and the ``payload`` columns.
    """
    within_us, bucket_us = to_micros(within), to_micros(bucket)
    ev = _prepare(events, keys, ts, seq, {"_a": first, "_b": second}, payload, bucket_us)
    ev = _by_bucket(ev, keys, _event_struct(ts, seq, payload, ["_a", "_b"]))
    local = Window.partitionBy(*keys, "_bucket").orderBy("_e")
    paired = ev.withColumn("_next", F.lead("_e").over(local))

    def is_pair(a: Column, b: Column) -> Column:
        return a["_a"] & b["_b"] & ((b["_t"] - a["_t"]) < F.lit(within_us))

    inside = paired.where(is_pair(F.col("_e"), F.col("_next"))).select(
        *keys, F.col("_e").alias("first"), F.col("_next").alias("second"))
    # The last event of a bucket pairs with the first event of the key's next
    # non-empty bucket: one summary row per key and bucket.
    ends = ev.groupBy(*keys, "_bucket").agg(F.min("_e").alias("_head"), F.max("_e").alias("_tail"))
    per_key = Window.partitionBy(*keys).orderBy("_bucket")
    ends = ends.withColumn("_next_head", F.lead("_head").over(per_key))
    across = ends.where(is_pair(F.col("_tail"), F.col("_next_head"))).select(
        *keys, F.col("_tail").alias("first"), F.col("_next_head").alias("second"))
    return inside.unionByName(across)


def with_next(events: DataFrame, keys: Sequence[str], ts: str = "ts", seq: str = "seq",
              payload: Sequence[str] = (), bucket: str | int = DEFAULT_BUCKET) -> DataFrame:
    """Every event as the struct ``event`` with the very next one of its key as ``next`` (null after the last)."""
    ev = _by_bucket(_prepare(events, keys, ts, seq, {}, payload, to_micros(bucket)), keys,
                    _event_struct(ts, seq, payload, []))
    local = Window.partitionBy(*keys, "_bucket").orderBy("_e")
    per_key = Window.partitionBy(*keys).orderBy("_bucket")
    heads = (ev.groupBy(*keys, "_bucket").agg(F.min("_e").alias("_head"))
             .select(*keys, "_bucket", F.lead("_head").over(per_key).alias("_later")))
    return (ev.withColumn("_next", F.lead("_e").over(local)).join(heads, [*keys, "_bucket"], "left")
            .select(*keys, F.col("_e").alias("event"), F.coalesce("_next", "_later").alias("next")))


def followed_by(events: DataFrame, keys: Sequence[str], start: Column, end: Column,
                ts: str = "ts", seq: str = "seq", payload: Sequence[str] = (),
                bucket: str | int = DEFAULT_BUCKET) -> DataFrame:
    """Each event matching ``start`` with the first later event matching
    ``end`` of the same key, however far (null when none follows).

    Events in between are skipped; one ``end`` may follow several starts.
    Returns ``keys``, a ``start`` struct and a ``next`` struct (``ts``,
    ``seq`` and ``payload``); the caller applies any deadline.
    """
    bucket_us = to_micros(bucket)
    ev = _prepare(events, keys, ts, seq, {"_s": start, "_x": end}, payload, bucket_us)
    ev = _by_bucket(ev, keys, _event_struct(ts, seq, payload, ["_s", "_x"]))
    later_first = Window.partitionBy(*keys, "_bucket").orderBy(
        F.col("_e._t").desc(), F.col(f"_e.{seq}").desc()).rowsBetween(Window.unboundedPreceding, -1)
    first_end = F.min(F.when(F.col("_e._x"), F.col("_e")))
    matched = ev.withColumn("_next_local", first_end.over(later_first))
    # First end of every later bucket of the key, from one summary row per
    # key and bucket.
    heads = ev.groupBy(*keys, "_bucket").agg(first_end.alias("_head"))
    later_buckets = Window.partitionBy(*keys).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = heads.withColumn("_carry", F.min("_head").over(later_buckets)).drop("_head")
    starts = matched.where(F.col("_e._s")).select(*keys, "_bucket", "_e", "_next_local")
    joined = starts.join(carry, [*keys, "_bucket"], "left")
    return joined.select(*keys, F.col("_e").alias("start"),
                         F.coalesce(F.col("_next_local"), F.col("_carry")).alias("next"))


def with_key_extremes(events: DataFrame, keys: Sequence[str], chosen: Column, ts: str = "ts", seq: str = "seq",
                      payload: Sequence[str] = (), bucket: str | int = DEFAULT_BUCKET) -> DataFrame:
    """Every event with the first and last event of its key that match ``chosen``.

    Returns ``keys`` and the structs ``event``, ``first`` and ``last`` (null without a
    match), which compare by time and arrival number.
    """
    ev = _by_bucket(_prepare(events, keys, ts, seq, {"_c": chosen}, payload, to_micros(bucket)), keys,
                    _event_struct(ts, seq, payload, ["_c"]))
    match = F.when(F.col("_e._c"), F.col("_e"))
    per_key = Window.partitionBy(*keys)
    ends = (ev.groupBy(*keys, "_bucket").agg(F.min(match).alias("_first"), F.max(match).alias("_last"))
            .select(*keys, "_bucket", F.min("_first").over(per_key).alias("first"),
                    F.max("_last").over(per_key).alias("last")))
    # A left join, though each event has a match: an inner one would add filters to one side only.
    return ev.join(ends, [*keys, "_bucket"], "left").select(*keys, F.col("_e").alias("event"), "first", "last")


def failure_bursts(events: DataFrame, keys: Sequence[str], failure: Column,
                   horizon: str | int = "2 seconds", min_count: int = 2,
                   ts: str = "ts", seq: str = "seq", payload: Sequence[str] = (),
                   extra_aggs: Sequence[Column] = (),
                   bucket: str | int = DEFAULT_BUCKET) -> DataFrame:
    """Bursts of failures per key, reported by timers that are never cancelled.

    Events are applied in ``(ts, seq)`` order.  A failure joins the key's
    list and sets a timer at ``ts + horizon``; any other event empties the
    list; a timer at ``T`` fires after every event with ``ts <= T``, reports
    the list if it holds ``min_count`` or more failures, then empties it.

    Closed form used here: a failure ``f`` is reported by the first timer at
    or after it, ``fire(f) = horizon + earliest failure time in
    [f.ts - horizon, f.ts]`` (reset or not), unless the next non-failure after
    it comes at or before ``fire(f)``; reported failures group by
    ``(key, fire)``.

    Returns ``keys, first_ts, first_seq, last_ts, last_seq, fail_count,
    fire_ts`` plus ``extra_aggs`` computed over each burst's failures.
    """
    h_us, bucket_us = to_micros(horizon), to_micros(bucket)
    if bucket_us < h_us:
        raise ValueError("bucket must be at least as long as the horizon")
    ev = _prepare(events, keys, ts, seq, {"_f": failure}, payload, bucket_us)
    # Copy failures within one horizon of their bucket's end into the next
    # bucket (for the look-back) and other events within one horizon of their
    # bucket's start into the previous bucket (for the look-ahead).
    offset = F.pmod(F.col("_t"), F.lit(bucket_us))
    homes = F.array(
        F.struct(F.col("_bucket").alias("b"), F.lit(True).alias("own")),
        F.when(F.col("_f") & (offset >= F.lit(bucket_us - h_us)),
               F.struct((F.col("_bucket") + 1).alias("b"), F.lit(False).alias("own"))),
        F.when(~F.col("_f") & (offset < F.lit(h_us)),
               F.struct((F.col("_bucket") - 1).alias("b"), F.lit(False).alias("own"))),
    )
    ev = (ev.withColumn("_home", F.explode(F.filter(homes, lambda h: h.isNotNull())))
          .withColumn("_bucket", F.col("_home.b")).withColumn("_own", F.col("_home.own"))
          .drop("_home"))
    part = [*keys, "_bucket"]
    look_back = Window.partitionBy(*part).orderBy("_t").rangeBetween(-h_us, 0)
    look_ahead = Window.partitionBy(*part).orderBy(
        F.col("_t").desc(), F.col(seq).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ev = (ev.withColumn("_fire", F.min(F.when(F.col("_f"), F.col("_t"))).over(look_back) + F.lit(h_us))
          .withColumn("_reset", F.min(F.when(~F.col("_f"), F.col("_t"))).over(look_ahead)))
    reported = ev.where(F.col("_own") & F.col("_f")
                        & (F.col("_reset").isNull() | (F.col("_reset") > F.col("_fire"))))
    order = F.struct(F.col("_t"), F.col(seq), F.col(ts))
    bursts = reported.groupBy(*keys, "_fire").agg(
        F.count(F.lit(1)).alias("fail_count"),
        F.min(order).alias("_first"), F.max(order).alias("_last"), *extra_aggs)
    extra_names = [c for c in bursts.columns
                   if c not in (*keys, "_fire", "fail_count", "_first", "_last")]
    return bursts.where(F.col("fail_count") >= min_count).select(
        *keys,
        F.col(f"_first.{ts}").alias("first_ts"), F.col(f"_first.{seq}").alias("first_seq"),
        F.col(f"_last.{ts}").alias("last_ts"), F.col(f"_last.{seq}").alias("last_seq"),
        "fail_count", F.timestamp_micros(F.col("_fire")).alias("fire_ts"), *extra_names)
