"""Time parsing and formatting that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time: four-digit year, optional fraction, optional zone
# (Z, +hh:mm, +hhmm or +hh). A missing zone means UTC.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)

# The same with a zone that is required.
ISO_INSTANT_WITH_ZONE_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
)


def parse_iso_instant(c: Column, require_zone: bool = False) -> Column:
    """ISO-8601 text to a timestamp; null when the text is not of that shape or
    names no real time. Text without a zone is read as UTC."""
    pattern = ISO_INSTANT_WITH_ZONE_PATTERN if require_zone else ISO_INSTANT_PATTERN
    zoned = F.when(c.rlike(r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(pattern), zoned.try_cast("timestamp"))


def _ntz(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ."""
    micros = F.unix_micros(ts)
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session zone."""
    return _ntz(ts).cast("date")


def utc_day_bounds(day) -> tuple[Column, Column]:
    """Start (inclusive) and end (exclusive) instants of a UTC day, as literals
    that Parquet filters can use."""
    start = F.lit(f"{day}T00:00:00Z").cast("timestamp")
    end = F.timestamp_add("DAY", F.lit(1), start)
    return start, end


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text in UTC: yyyy-MM-ddTHH:mm:ss, a dot and six digits only when
    the microseconds are not zero, then +00:00."""
    wall = _ntz(ts)
    base = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(base, frac, F.lit("+00:00")))


def file_stamp(ts: Column) -> Column:
    """Archive label of an instant in UTC, to the second: yyyy-MM-dd_HH-mm-ss."""
    return F.date_format(_ntz(ts), "yyyy-MM-dd_HH-mm-ss")
