"""Date, timestamp and calendar-key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip

# An ISO date from year 1 on, optionally followed by a time of day and a zone.
_ISO_DATE_PREFIX = r"^(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
# An ISO timestamp: date, optional time, optional zone.
_ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
# A zone suffix counts only after a time of day ('2024-01-05' has none).
_HAS_ZONE = r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
_HAS_TIME = r"[T ][0-9]{2}:[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """Text that starts with a valid ``yyyy-MM-dd`` date, optionally followed
    by a time, as that date; anything else (including 2024-02-30) is null."""
    s = strip(c)
    return F.when(s.rlike(_ISO_DATE_PREFIX), F.substring(s, 1, 10).try_cast("date"))


def iso_timestamp_utc(c: Column | str) -> Column:
    """ISO timestamp text as an instant: an offset is applied, no zone means
    UTC, whatever the session time zone; bad text is null."""
    s = strip(c)
    with_time = F.when(s.rlike(_HAS_TIME), s).otherwise(F.concat(s, F.lit("T00:00:00")))
    zoned = F.when(s.rlike(_HAS_ZONE), s).otherwise(F.concat(with_time, F.lit("+00:00")))
    return F.when(s.rlike(_ISO_TIMESTAMP), zoned.try_cast("timestamp"))


def as_date(c: Column | str, dtype: str) -> Column:
    """A date column from whatever type the source has."""
    c = _col(c)
    if dtype == "date":
        return c
    if dtype.startswith("timestamp"):
        return F.to_date(c)
    return iso_date(c)


def as_timestamp(c: Column | str, dtype: str) -> Column:
    """A UTC timestamp column from whatever type the source has."""
    c = _col(c)
    if dtype == "timestamp":
        return c
    if dtype == "timestamp_ntz" or dtype == "date":
        # Wall-clock values without a zone are read as UTC.
        return iso_timestamp_utc(c.cast("string"))
    return iso_timestamp_utc(c)


def iso_year_week(d: Column | str) -> Column:
    """ISO week label 'YYYY-Www' (2024-12-30 gives '2025-W01')."""
    d = _col(d)
    return F.when(
        d.isNotNull(),
        F.format_string("%04d-W%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d)),
    )


def week_start(d: Column | str) -> Column:
    """Monday of the ISO week."""
    return F.trunc(_col(d), "week")


def year_month(d: Column | str) -> Column:
    return F.date_format(_col(d), "yyyy-MM")


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds (floor) of a timestamp; differences of these count
    the second boundaries crossed."""
    return F.unix_seconds(_col(ts))


def utc_instant(value: str) -> Column:
    """A timestamp literal from ISO text with an explicit zone."""
    return F.lit(value).cast("timestamp")
