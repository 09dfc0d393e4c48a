"""Column expressions for event times.

All of them evaluate inside the JVM (whole-stage codegen) and none depends on
the session time zone: dates and text are taken on the UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict ISO-8601 instant: date, 'T', time with 1-6 optional fraction digits,
# then an optional 'Z' or +-HH:MM offset.
# ``\z`` (not ``$``) so that a trailing line break does not pass.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_HAS_ZONE_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp; null where the text is not a valid instant.

    The pattern gate rejects anything Spark's lenient cast would accept but
    the format does not allow (spaces, date-only values, other separators).
    The cast then rejects impossible dates and times and offsets beyond 18
    hours.  Text without an offset is UTC.
    """
    zoned = F.when(text.rlike(_HAS_ZONE_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), zoned.try_cast("timestamp"))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as TIMESTAMP_NTZ.

    Counted from the epoch, so an hour that the session's zone has twice is read right.
    """
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def utc_text(ts: Column, pattern: str) -> Column:
    """Format an instant on the UTC wall clock (fractions are cut, not rounded)."""
    return F.date_format(utc_wall_clock(ts), pattern)


def whole_seconds(ts: Column) -> Column:
    """Seconds since the epoch, rounded down."""
    return F.unix_seconds(ts)


def week_start(day: Column) -> Column:
    """Monday of the ISO week containing ``day``."""
    return F.to_date(F.date_trunc("week", day))
