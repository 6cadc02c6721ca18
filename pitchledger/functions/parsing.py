"""Strict SQL parsers for feed strings. None raises on invalid input or depends on the session time zone."""

from __future__ import annotations

ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)
SECONDS_PER_DAY = 86_400


def quoted(name: str) -> str:
    """Quote `name` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_number(text: str) -> str:
    """Parse `text` as a finite double, or null if invalid. A plain cast would also accept `NaN` and `2f`.

    Regex validation is several times slower than casting, so the cast itself is made strict. It accepts only one
    type suffix, so appending `d` rejects input that already has one. Leading control characters and hexadecimal
    are rejected before the cast. Overflow is detected by multiplying by zero, which turns infinity into NaN.
    """
    trimmed = f"trim({text})"
    is_decimal = f"{trimmed} >= '+' AND {trimmed} < ':' AND NOT contains({trimmed}, 'x') AND NOT contains({trimmed}, 'X')"
    number = f"try_cast(concat(if({is_decimal}, {trimmed}, NULL), 'd') AS double)"
    return f"nanvl({number} + 0D * {number}, NULL)"


def parse_boolean(text: str) -> str:
    """Parse `text` as a JSON boolean, or null if invalid. A plain cast would also accept `yes` and `1`."""
    return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"


def parse_timestamp(text: str) -> str:
    """Parse `text` as an ISO-8601 timestamp with an explicit offset, or null if invalid."""
    return f"CASE WHEN {text} RLIKE r'{ISO_TIMESTAMP_PATTERN}' THEN try_cast({text} AS timestamp) END"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Compute the index of the epoch-aligned bucket of width `bucket_seconds` that contains `timestamp`."""
    return f"floor(unix_seconds({timestamp}) / {bucket_seconds})"


def to_utc_date(timestamp: str) -> str:
    """Convert `timestamp` to its UTC date."""
    return f"date_from_unix_date(int({time_bucket(timestamp, SECONDS_PER_DAY)}))"
