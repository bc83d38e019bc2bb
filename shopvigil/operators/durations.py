"""Durations given as ``"5 minutes"``, ``"2 s"`` or a number of seconds."""

from __future__ import annotations

_UNIT_MICROS = {
    "microsecond": 1, "us": 1,
    "millisecond": 1_000, "ms": 1_000,
    "second": 1_000_000, "sec": 1_000_000, "s": 1_000_000,
    "minute": 60_000_000, "min": 60_000_000, "m": 60_000_000,
    "hour": 3_600_000_000, "h": 3_600_000_000,
    "day": 86_400_000_000, "d": 86_400_000_000,
    "week": 604_800_000_000,
}


def to_micros(duration: str | int | float) -> int:
    """Microseconds in ``duration``; a bare number means seconds."""
    if isinstance(duration, (int, float)):
        return int(round(duration * 1_000_000))
    parts = duration.strip().lower().split()
    if len(parts) == 1:
        return int(round(float(parts[0]) * 1_000_000))
    if len(parts) != 2:
        raise ValueError(f"cannot read duration {duration!r}")
    amount, unit = float(parts[0]), parts[1]
    if unit not in _UNIT_MICROS and unit.endswith("s"):
        unit = unit[:-1]
    if unit not in _UNIT_MICROS:
        raise ValueError(f"unknown unit in duration {duration!r}")
    return int(round(amount * _UNIT_MICROS[unit]))


def to_seconds(duration: str | int | float) -> float:
    return to_micros(duration) / 1_000_000
