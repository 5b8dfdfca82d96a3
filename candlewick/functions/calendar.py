"""Weekday and UTC arithmetic. All expressions are independent of the current time and the session time zone."""

from __future__ import annotations

MICROS_PER_UNIT = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def utc_floor(timestamp: str, unit: str) -> str:
    """Truncate ``timestamp`` to the start of its UTC minute, hour or day."""
    return f"timestamp_micros({_floor_micros(timestamp, unit)})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``."""
    return f"date_from_unix_date(int({_floor_micros(timestamp, 'day')} DIV {MICROS_PER_UNIT['day']}))"


def monday_of(date: str) -> str:
    """Return the Monday on or before ``date``."""
    return f"date_sub({date}, weekday({date}))"


def date_block_id(date: str, bits: int = 6) -> str:
    """Return the ID of the block of ``2 ** bits`` consecutive days that contains ``date``."""
    return f"shiftright(unix_date({date}), {bits})"


def weekdays_between(start: str, end: str) -> str:
    """Count the weekdays (Monday to Friday) from ``start`` (exclusive) to ``end`` (inclusive)."""
    weeks = f"datediff({monday_of(end)}, {monday_of(start)}) DIV 7"
    return f"int(5 * ({weeks}) + least(weekday({end}), 4) - least(weekday({start}), 4))"


def add_weekdays(date: str, count: str) -> str:
    """Add a positive ``count`` of weekdays (Monday to Friday) to ``date``. Holidays are not skipped."""
    monday_offset = f"(least(weekday({date}), 4) + {count})"
    return f"date_add({monday_of(date)}, int({monday_offset} + 2 * ({monday_offset} DIV 5)))"


def _floor_micros(timestamp: str, unit: str) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {MICROS_PER_UNIT[unit]}))"
