"""Conversions between epoch values, temporal types and ISO 8601 strings, all in UTC."""

from __future__ import annotations

MICROS_PER_SECOND = 1_000_000
MILLIS_PER_DAY = 86_400_000

# Inclusive bounds for years 1 to 9999, in epoch days and epoch milliseconds.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896
FIRST_MILLI = FIRST_DAY * MILLIS_PER_DAY
LAST_MILLI = (LAST_DAY + 1) * MILLIS_PER_DAY - 1


def floor_to(number: str, step: int | str) -> str:
    """Round ``number`` down to a multiple of ``step``."""
    return f"({number} - pmod({number}, {step}))"


def window_start_micros(timestamp: str, seconds: int) -> str:
    """Return the start of the epoch-aligned, half-open window containing ``timestamp``, in epoch microseconds."""
    if seconds <= 0:
        raise ValueError(f"a window must last at least a second, not {seconds}")
    return floor_to(f"unix_micros({timestamp})", seconds * MICROS_PER_SECOND)


def window_start(timestamp: str, seconds: int) -> str:
    """Return the start of the epoch-aligned, half-open window containing ``timestamp``."""
    return f"timestamp_micros({window_start_micros(timestamp, seconds)})"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int({_epoch_day(f'unix_millis({timestamp})')}))"


def wall_clock_as_utc(timestamp_ntz: str) -> str:
    """Interpret a ``TIMESTAMP_NTZ`` as UTC. A plain cast would use the session time zone."""
    since_epoch = f"{timestamp_ntz} - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return f"timestamp_seconds(cast({since_epoch} AS decimal(19, 6)))"


def iso_date(days: str) -> str:
    """Format epoch days as ``yyyy-MM-dd``, or null outside years 1 to 9999."""
    formatted = f"string(date_from_unix_date(int({days})))"
    return f"if({days} >= {FIRST_DAY} AND {days} <= {LAST_DAY}, {formatted}, NULL)"


def iso_clock(millis: str) -> str:
    """Format milliseconds modulo 24 hours as ``06:07:08.12Z``, trimming trailing zeros from the fraction."""

    def format_part(period: int, unit: int, width: int) -> str:
        return f"lpad(string(pmod({millis}, {period}) div {unit}), {width}, '0')"

    hh = format_part(MILLIS_PER_DAY, 3_600_000, 2)
    mm = format_part(3_600_000, 60_000, 2)
    ss = format_part(60_000, 1000, 2)
    fraction = f"if(pmod({millis}, 1000) = 0, '', concat('.', trim(TRAILING '0' FROM {format_part(1000, 1, 3)})))"
    return f"concat({hh}, ':', {mm}, ':', {ss}, {fraction}, 'Z')"


def iso_instant(millis: str) -> str:
    """Format epoch milliseconds as ``2024-03-05T06:07:08.12Z``, or null outside years 1 to 9999."""
    formatted = f"concat(string(date_from_unix_date(int({_epoch_day(millis)}))), 'T', {iso_clock(millis)})"
    return (
        f"if({millis} >= {FIRST_MILLI} AND {millis} <= {LAST_MILLI}, {formatted}, NULL)"
    )


def _epoch_day(millis: str) -> str:
    return f"{floor_to(millis, MILLIS_PER_DAY)} div {MILLIS_PER_DAY}"
