"""Column expressions that turn raw export text into typed values.

Every function here returns a Spark ``Column`` built from built-in functions, so
parsing runs inside whole-stage code generation on the executors and never
calls back into Python.  Malformed text becomes null instead of failing the job;
strict callers can check for nulls afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction.  'NaN', 'Infinity', 'n/a', '12,5' and exponents do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Edit times: date, 'T' or space, time, optional fraction, optional zone given as
# 'Z' or +HH:MM / -HH:MM.  Text without a zone is UTC.
EVENT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
_HAS_ZONE_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})$"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(text: Column | str) -> Column:
    """Text with surrounding spaces removed."""
    return F.trim(_col(text))


def parse_coordinate(text: Column | str) -> Column:
    """Coordinate text to a finite double, or null when it is not a plain decimal.

    The value is normalised so that -0.0 and 0.0 are the same number.
    """
    t = trimmed(text)
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN), value + F.lit(0.0))


def parse_event_time(text: Column | str) -> Column:
    """Edit-time text to a UTC instant (``timestamp``), or null.

    Accepts ``YYYY-MM-DD[T ]HH:MM:SS[.fraction][Z|+HH:MM|-HH:MM]``; text without
    a zone is read as UTC whatever the session time zone is.  Impossible dates
    and times (month 13, day 45, hour 25) give null.
    """
    t = _col(text)
    with_zone = F.when(t.rlike(_HAS_ZONE_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(EVENT_TIME_PATTERN), with_zone.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_end(ts: Column | str) -> Column:
    """The UTC month of an instant, labelled by its last day."""
    return F.last_day(utc_date(ts))


def snapshot_of(key: Column | str) -> Column:
    """Snapshot folder of an object key: the text before the first '/'."""
    return F.substring_index(_col(key), "/", 1)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC."""
    return F.unix_seconds(_col(ts))


def is_csv_key(key: Column | str, suffix: str = ".csv") -> Column:
    """True for keys of CSV results; the suffix test is case-sensitive."""
    return _col(key).endswith(F.lit(suffix))


def starts_with(text: Column | str, prefix: str) -> Column:
    """Case-sensitive prefix test anchored at the start; null never passes."""
    return F.coalesce(F.startswith(_col(text), F.lit(prefix)), F.lit(False))


def matches_pattern(text: Column | str, pattern: str) -> Column:
    """Whether a regular expression matches from the first character on; null never matches.

    The match needn't reach the text's end.  Every alternative is anchored, and
    the pattern's own flags, such as ``(?i)``, hold for all of it.
    """
    return F.coalesce(_col(text).rlike(rf"\A(?:{pattern})"), F.lit(False))


def folder_date(folder: Column | str) -> Column:
    """A snapshot folder name read as the instant 00:00 UTC of that date."""
    return F.concat(_col(folder), F.lit("T00:00:00Z")).try_cast("timestamp")
