"""Date and time arithmetic on epoch milliseconds. Always uses UTC, regardless of the session time zone."""

from __future__ import annotations

from ebbwatch.functions.sql import literal

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# The last millisecond of the year 9999.
MAX_EPOCH_MS = 253_402_300_799_999

# 1 January 1970 was a Thursday, so week 0 starts three days earlier.
_FIRST_MONDAY_MS = -3 * DAY_MS

NANOSECONDS_PER_UNIT = {"s": 10**9, "ms": 10**6, "us": 10**3, "ns": 1}

_ISO_DATE_TIME = literal(
    r"^(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d(?:[.,]\d+)?))?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def count_full_periods(milliseconds: str, period_ms: int) -> str:
    """Count the full periods in a duration. For a timestamp, this is the index of its period."""
    return f"floor(({milliseconds}) / {period_ms}L)"


def epoch_day(ts: str) -> str:
    """Return the number of days since 1 January 1970."""
    return count_full_periods(ts, DAY_MS)


def elapsed_days(start: str, end: str) -> str:
    """Count full 24-hour periods between two timestamps. Unlike ``datediff``, 23:00 to 01:00 returns 0."""
    return count_full_periods(f"{end} - {start}", DAY_MS)


def epoch_day_to_date(day: str) -> str:
    """Convert days since the epoch to a date."""
    return f"date_from_unix_date(int({day}))"


def event_date(ts: str) -> str:
    """Return the date of a timestamp, or null outside the years 1970 to 9999."""
    return f"if({ts} BETWEEN 0 AND {MAX_EPOCH_MS}, {epoch_day_to_date(epoch_day(ts))}, NULL)"


def hour_start(ts: str) -> str:
    """Truncate a timestamp to the hour, in epoch milliseconds."""
    return f"({count_full_periods(ts, HOUR_MS)} * {HOUR_MS})"


def epoch_week(ts: str) -> str:
    """Return the index of the Monday-to-Sunday week that contains a timestamp."""
    return count_full_periods(f"{ts} - ({_FIRST_MONDAY_MS})", WEEK_MS)


def week_start(week: str) -> str:
    """Return the start of the week with the given index, in epoch milliseconds."""
    return f"(({week}) * {WEEK_MS}L + ({_FIRST_MONDAY_MS}))"


def hour_start_of_timestamp(timestamp: str) -> str:
    """Truncate a timestamp without time zone to the hour, in epoch milliseconds, treating it as UTC."""
    return (
        f"(unix_date(date({timestamp})) * {DAY_MS}L + hour({timestamp}) * {HOUR_MS}L)"
    )


def to_milliseconds(epoch: str, unit: str) -> str:
    """Convert an epoch time in 's', 'ms', 'us' or 'ns' to whole milliseconds."""
    if unit not in NANOSECONDS_PER_UNIT:
        raise ValueError(
            f"unknown time unit {unit!r}; use one of {list(NANOSECONDS_PER_UNIT)}"
        )
    ns_per_unit = NANOSECONDS_PER_UNIT[unit]
    ns_per_ms = NANOSECONDS_PER_UNIT["ms"]
    if ns_per_unit == ns_per_ms:
        return epoch
    if ns_per_unit > ns_per_ms:
        return f"({epoch} * {ns_per_unit // ns_per_ms})"
    return f"({epoch} DIV {ns_per_ms // ns_per_unit})"


def parse_iso_milliseconds(text: str) -> str:
    """Parse an ISO 8601 date-time to epoch milliseconds, or null if invalid. The offset defaults to UTC."""
    # Wrap the seconds and offset in brackets so that missing values can be detected and given defaults.
    bracketed = f"regexp_replace({text}, {_ISO_DATE_TIME}, '$1-$2-$3T$4:$5:($6)[$7]')"
    normalized = (
        f"translate(replace(replace({bracketed}, '()', '00'), '[]', 'Z'), ',()[]', '.')"
    )
    return f"if({text} RLIKE {_ISO_DATE_TIME}, unix_millis(try_cast({normalized} AS timestamp_ltz)), NULL)"
