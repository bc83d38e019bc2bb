"""Raw lines to typed event tables, with malformed units set aside.

Four feeds, four parsers.  Each ``parse_*`` function keeps every input row and
adds the typed columns plus a ``well_formed`` flag, so one scan feeds both the
typed table and the quarantine.  Parsing is a single projection of built-in
expressions; no Python runs per row.

The behaviour topic may hold the same record twice (a partition read twice);
a record is identified by ``(kafka_partition, kafka_offset)`` and counted once.
The dedup is a hash shuffle on that pair, which spreads evenly however skewed
the event keys are, and it runs after filtering and projecting, so only the
columns a job needs cross the network.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvigil.functions.parsing import (
    epoch_seconds_to_ts, field, split_fields, strict_bigint, strict_int,
    strict_log_time,
)

RECORD_KEY = ["kafka_partition", "kafka_offset"]
#: Behaviour records that a task holds in memory, about, where their number is known.
TASK_RECORDS = 1_000_000

BEHAVIOR_COLUMNS = ["kafka_partition", "kafka_offset", "user_id", "item_id",
                    "category_id", "behavior", "ts"]
ACCESS_COLUMNS = ["log_file", "line_no", "ip", "user_id", "ts", "method", "url"]
LOGIN_COLUMNS = ["recv_seq", "recv_ts", "user_id", "ip", "event_type", "ts"]
ORDER_COLUMNS = ["recv_seq", "recv_ts", "order_id", "event_type", "ts"]


def _parsed(raw: DataFrame, text: str, separator: str, fields: dict[int, str],
            build: dict[str, Column], min_fields: int, passthrough: list[str]) -> DataFrame:
    """Layered parse: split once, trim each needed field once, then type.

    Returns ``passthrough`` columns plus ``_r``, a struct of the typed
    columns in ``build`` and ``well_formed``.  Keeping the typed values in
    one struct lets callers filter on ``well_formed`` without Catalyst
    inlining the whole parse into the filter (which would run it twice).
    """
    split = raw.select(*passthrough, split_fields(F.col(text), separator).alias("_f"))
    trimmed = split.select(*passthrough, (F.size("_f") >= min_fields).alias("_long_enough"),
                           *[field(F.col("_f"), i).alias(name) for i, name in fields.items()])
    ok = F.col("_long_enough")
    for column in build.values():
        ok = ok & column.isNotNull()
    record = F.struct(*[c.alias(n) for n, c in build.items()],
                      F.coalesce(ok, F.lit(False)).alias("well_formed"))
    return trimmed.select(*passthrough, record.alias("_r"))


def _rows(parsed: DataFrame, passthrough: list[str], well_formed: bool | None) -> DataFrame:
    """Flatten ``_r``; keep only well-formed (or only malformed) rows if asked.

    The filter runs inside a one-row generator over the parsed struct, so it
    cannot be pushed below the parse; the pass-through columns keep their
    identity, so a partitioning on them carries through.
    """
    if well_formed is None:
        return parsed.select(*passthrough, "_r.*")
    want = F.lit(well_formed)
    kept = parsed.select(*passthrough, F.explode(
        F.filter(F.array(F.col("_r")), lambda r: r["well_formed"] == want)).alias("_x"))
    return kept.select(*passthrough, "_x.*")


def _behavior(raw: DataFrame, well_formed: bool | None) -> DataFrame:
    passthrough = list(raw.columns)
    parsed = _parsed(raw, "value", ",", {0: "_t0", 1: "_t1", 2: "_t2", 3: "_t3", 4: "_t4"}, {
        "user_id": strict_bigint(F.col("_t0")),
        "item_id": strict_bigint(F.col("_t1")),
        "category_id": strict_int(F.col("_t2")),
        "behavior": F.col("_t3"),
        "ts": epoch_seconds_to_ts(strict_bigint(F.col("_t4"))),
    }, 5, passthrough)
    return _rows(parsed, passthrough, well_formed)


def _access(raw: DataFrame, well_formed: bool | None) -> DataFrame:
    passthrough = list(raw.columns)
    parsed = _parsed(raw, "line", " ", {0: "_t0", 1: "_t1", 3: "_t3", 5: "_t5", 6: "_t6"}, {
        "ip": F.col("_t0"),
        "user_id": F.col("_t1"),
        "ts": strict_log_time(F.col("_t3")),
        "method": F.col("_t5"),
        "url": F.col("_t6"),
    }, 7, passthrough)
    return _rows(parsed, passthrough, well_formed)


def _login(raw: DataFrame, well_formed: bool | None) -> DataFrame:
    passthrough = list(raw.columns)
    parsed = _parsed(raw, "line", ",", {0: "_t0", 1: "_t1", 2: "_t2", 3: "_t3"}, {
        "user_id": strict_bigint(F.col("_t0")),
        "ip": F.col("_t1"),
        "event_type": F.col("_t2"),
        "ts": epoch_seconds_to_ts(strict_bigint(F.col("_t3"))),
    }, 4, passthrough)
    return _rows(parsed, passthrough, well_formed)


def _order(raw: DataFrame, well_formed: bool | None) -> DataFrame:
    passthrough = list(raw.columns)
    parsed = _parsed(raw, "line", ",", {0: "_t0", 1: "_t1", 2: "_t2"}, {
        "order_id": strict_bigint(F.col("_t0")),
        "event_type": F.col("_t1"),
        "ts": epoch_seconds_to_ts(strict_bigint(F.col("_t2"))),
    }, 3, passthrough)
    return _rows(parsed, passthrough, well_formed)


def parse_behavior(raw: DataFrame) -> DataFrame:
    """``user_id,item_id,category_id,behavior,epoch_seconds`` per record.

    At least five fields; extra fields are ignored.  Ids are signed 64-bit,
    the category signed 32-bit, and the behaviour is kept as written after
    trimming (case and quotes included).  Every input row is kept, with the
    typed columns and a ``well_formed`` flag.
    """
    return _behavior(raw, None)


def parse_access(raw: DataFrame, well_formed: bool | None = None) -> DataFrame:
    """``ip user - dd/MM/yyyy:HH:mm:ss zone METHOD url ...`` per line.

    Split on every single space, so a doubled space shifts the fields and
    makes the line malformed.  Fields 2 and 4 are ignored; ``user_id`` is
    text (``-`` kept); method and url are verbatim after trimming.
    ``well_formed`` keeps only lines of that verdict.
    """
    return _access(raw, well_formed)


def parse_login(raw: DataFrame) -> DataFrame:
    """``user_id,ip,event_type,epoch_seconds`` per received line."""
    return _login(raw, None)


def parse_order(raw: DataFrame) -> DataFrame:
    """``order_id,event_type,epoch_seconds`` per received line."""
    return _order(raw, None)


# --- typed tables -----------------------------------------------------------

def tasks_for(raw: DataFrame) -> int:
    """Shuffle partitions for a stored table, so many that those of a large one don't grow with it.

    Counting the rows of stored files reads no more than their footers.
    """
    return max(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")), raw.count() // TASK_RECORDS + 1)


def behavior_events(raw: DataFrame, columns: Iterable[str] = BEHAVIOR_COLUMNS,
                    where: Column | None = None, tasks: int | None = None) -> DataFrame:
    """Well-formed behaviour records, each partition and offset once.

    ``where`` filters parsed rows before the dedup shuffle and ``columns``
    are the only ones kept, so a job that needs views of items ships just
    ``(partition, offset, item_id, ts)``.  Copies of a record are identical,
    so filtering before the dedup is exact.  The shuffle has a fixed number of
    partitions: what follows may hold several rows per record in memory, so
    adaptive coalescing must not put millions of records into one task.
    ``tasks`` is that number, by default the session's.
    """
    parsed = _behavior(raw, True)
    if where is not None:
        parsed = parsed.where(where)
    keep = list(dict.fromkeys([*RECORD_KEY, *columns]))
    partitions = tasks or int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deduped = parsed.select(*keep).repartition(partitions, *RECORD_KEY).dropDuplicates(RECORD_KEY)
    return deduped.select(*columns)


def behavior_table(raw: DataFrame) -> DataFrame:
    """The typed behaviour table, one row per well-formed record."""
    return behavior_events(raw, BEHAVIOR_COLUMNS)


def access_table(raw: DataFrame) -> DataFrame:
    """The typed request table, one row per well-formed log line."""
    return _access(raw, True).select(*ACCESS_COLUMNS)


def login_table(raw: DataFrame) -> DataFrame:
    """Typed sign-in events; a line received twice gives two rows."""
    return _login(raw, True).select(*LOGIN_COLUMNS)


def order_table(raw: DataFrame) -> DataFrame:
    """Typed order events; a line received twice gives two rows."""
    return _order(raw, True).select(*ORDER_COLUMNS)


# --- quarantine -------------------------------------------------------------

QUARANTINE_COLUMNS = ["table_name", "locator", "raw"]


def behavior_quarantine(raw: DataFrame) -> DataFrame:
    """Malformed behaviour records, once per partition and offset."""
    bad = (_behavior(raw, False)
           .select(*RECORD_KEY, "value").dropDuplicates(RECORD_KEY))
    return bad.select(
        F.lit("behavior_topic").alias("table_name"),
        F.concat_ws(":", F.col("kafka_partition").cast("string"),
                    F.col("kafka_offset").cast("string")).alias("locator"),
        F.col("value").alias("raw"))


def access_quarantine(raw: DataFrame) -> DataFrame:
    bad = _access(raw, False)
    return bad.select(
        F.lit("access_lines").alias("table_name"),
        F.concat_ws(":", F.col("log_file"), F.col("line_no").cast("string")).alias("locator"),
        F.col("line").alias("raw"))


def login_quarantine(raw: DataFrame) -> DataFrame:
    bad = _login(raw, False)
    return bad.select(F.lit("login_lines").alias("table_name"),
                      F.col("recv_seq").cast("string").alias("locator"),
                      F.col("line").alias("raw"))


def order_quarantine(raw: DataFrame) -> DataFrame:
    bad = _order(raw, False)
    return bad.select(F.lit("order_lines").alias("table_name"),
                      F.col("recv_seq").cast("string").alias("locator"),
                      F.col("line").alias("raw"))


def malformed_units(raw: DataFrame, table: str) -> DataFrame:
    """Raw rows (all raw columns) that the ingest of ``table`` rejects.

    Behaviour records are taken once per partition and offset.
    """
    if table == "behavior_topic":
        return _behavior(raw, False).select(*raw.columns).dropDuplicates(RECORD_KEY)
    parse = {"access_lines": _access, "login_lines": _login, "order_lines": _order}[table]
    return parse(raw, False).select(*raw.columns)
