"""Strict field parsing for delimited event lines.

The feeds are plain delimited text with no quoting.  A field is trimmed of
leading and trailing characters U+0000 to U+0020 (space, tab, CR, other C0
controls) and of nothing else, so a no-break space (U+00A0) survives and makes
a number malformed.  Numbers are an optional sign and ASCII digits that fit
the target width; anything else (``12.5``, ``1e6``, ``x123``, quoted digits,
out-of-range ids) is malformed.  All expressions are built-in Spark SQL, so
parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a field is trimmed of: U+0000 through U+0020.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# Whole-input anchors (\A, \z): "$" would also match before a final line
# terminator such as U+2028, which trimming does not remove.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
LOG_TIME_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC, the range
# of years a timestamp may take.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def split_fields(line: Column, separator: str) -> Column:
    """Split on every occurrence of ``separator``; empty fields are kept."""
    return F.split(line, _regex_literal(separator), -1)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".$|()[]{}^?*+\\" else ch for ch in text)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) trimmed, or null when the line is too short."""
    return trim_controls(F.get(fields, index))


def trim_controls(text: Column) -> Column:
    """Strip leading and trailing U+0000..U+0020 and nothing else."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def strict_bigint(text: Column) -> Column:
    """Optional sign and ASCII digits within signed 64 bits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """Optional sign and ASCII digits within signed 32 bits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds as a UTC timestamp; null outside years 1 to 9999."""
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
                  F.timestamp_seconds(seconds))


def strict_log_time(text: Column) -> Column:
    """``dd/MM/yyyy:HH:mm:ss`` in UTC with two-digit day and month.

    Month names, impossible dates (day 32, 30 February, hour 24, year 0000)
    and any extra text give null, so times stay within years 1 to 9999 like
    every other event time.
    """
    parsed = F.when(text.rlike(LOG_TIME_PATTERN), F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT)))
    return F.when(F.year(parsed) >= 1, parsed)
