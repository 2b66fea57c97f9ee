"""SQL expressions for UTC timestamp arithmetic, using epoch microseconds so the session time zone has no effect."""

from datetime import UTC, datetime

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
HOUR = 3600
SECONDS_PER_DAY = 86400

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_ISO_ZONE = r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])"
_ISO_TIMESTAMP_PATTERN = rf"\A{_ISO_DATE}(?:[T ]{_ISO_TIME}{_ISO_ZONE}?)?\z"


def timestamp_literal(dt: datetime) -> str:
    """Convert a datetime to a SQL timestamp literal. Naive datetimes are treated as UTC, not system local time."""
    utc_dt = dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)
    return f"TIMESTAMP_LTZ '{utc_dt.isoformat()}'"


def instant_at(micros: int | None) -> str:
    """Convert epoch microseconds to a SQL timestamp literal, or a null timestamp if ``micros`` is None."""
    return "timestamp(NULL)" if micros is None else f"timestamp_micros({micros}L)"


def add_seconds(ts: str, seconds: int | str) -> str:
    """Add a whole number of seconds to ``ts``."""
    return f"timestamp_micros(unix_micros({ts}) + ({seconds}) * {MICROS_PER_SECOND}L)"


def floor_to_interval(ts: str, interval_sec: int) -> str:
    """Round ``ts`` down to a multiple of ``interval_sec`` since the epoch."""
    return f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {interval_sec * MICROS_PER_SECOND}L))"


def ceil_to_interval(ts: str, interval_sec: int) -> str:
    """Round ``ts`` up to a multiple of ``interval_sec`` since the epoch."""
    return f"timestamp_micros(unix_micros({ts}) + pmod(-unix_micros({ts}), {interval_sec * MICROS_PER_SECOND}L))"


def next_microsecond(ts: str) -> str:
    """Add one microsecond to ``ts``, turning an inclusive upper bound into an exclusive one."""
    return f"timestamp_micros(unix_micros({ts}) + 1)"


def interval_end(ts: str, interval_sec: int) -> str:
    """Return the first multiple of ``interval_sec`` since the epoch that is strictly after ``ts``."""
    return add_seconds(floor_to_interval(ts, interval_sec), interval_sec)


def micros_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in whole microseconds."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return f"({micros_between(start, end)} / {MICROS_PER_SECOND}D)"


def tick_count(start: str, end: str, interval_sec: int) -> str:
    """Count the multiples of ``interval_sec`` in ``[start, end)``."""
    span_micros = micros_between(
        ceil_to_interval(start, interval_sec), ceil_to_interval(end, interval_sec)
    )
    return f"greatest({span_micros} div {interval_sec * MICROS_PER_SECOND}L, 0L)"


def tick_sequence(start: str, end: str, interval_sec: int) -> str:
    """Return the multiples of ``interval_sec`` in ``[start, end)`` as epoch microseconds, or null if there are none."""
    first = f"unix_micros({ceil_to_interval(start, interval_sec)})"
    last = f"unix_micros({end}) - 1"
    return f"if({first} <= {last}, sequence({first}, {last}, {interval_sec * MICROS_PER_SECOND}L), NULL)"


def utc_date(ts: str) -> str:
    """Return the UTC date of ``ts``."""
    return f"date_from_unix_date(int(unix_seconds({floor_to_interval(ts, SECONDS_PER_DAY)}) div {SECONDS_PER_DAY}))"


def utc_midnight(date: str) -> str:
    """Return the timestamp at the start of ``date`` in UTC."""
    return f"timestamp_seconds(unix_date({date}) * {SECONDS_PER_DAY}L)"


def format_utc(ts: str) -> str:
    """Format ``ts`` for display with second precision, e.g. ``2026-01-31 08:05:00 UTC``."""
    utc_ntz = (
        f"timestampadd(SECOND, unix_seconds({ts}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    return f"concat(string({utc_ntz}), ' UTC')"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 date or datetime, returning null for anything else. The time zone defaults to UTC.

    Spark's cast also accepts padded strings, a bare year and a bare time (using today's date), so a regex
    checks the format first and the cast only verifies that the date and time values are valid.
    """
    sign = f"substring({text}, -6, 1)"
    offset_sec = f"(int(substring({text}, -5, 2)) * {HOUR} + int(substring({text}, -2)) * {SECONDS_PER_MINUTE})"
    local_ts = (
        f"try_cast(concat(substring({text}, 1, length({text}) - 6), 'Z') AS timestamp)"
    )
    return f"""CASE
        WHEN {text} IS NULL OR {text} NOT RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN NULL
        WHEN length({text}) = 10 THEN try_cast(concat({text}, 'T00:00:00Z') AS timestamp)
        WHEN {sign} IN ('+', '-') THEN {add_seconds(local_ts, f"if({sign} = '+', -1, 1) * {offset_sec}")}
        ELSE try_cast(if(endswith({text}, 'Z'), {text}, concat({text}, 'Z')) AS timestamp) END"""
