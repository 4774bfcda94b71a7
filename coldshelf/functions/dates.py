"""Date and timestamp arithmetic in an explicit time zone.

``date_format`` and casts between dates and timestamps depend on the session time zone. This module avoids
them so that a run selects the same rows on every cluster.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

# The service's time zone: Yangon, which has no daylight saving time.
LOCAL_ZONE = "+06:30"
UNDATED = "undated"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SECONDS_PER_DAY = 86_400


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return (as_utc(dt) - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime. Inverse of :func:`to_micros`."""
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def iso_string(dt: datetime | None) -> str | None:
    """Format a Python datetime in the same ISO 8601 format as :func:`iso_text`."""
    return dt and as_utc(dt).isoformat(timespec="milliseconds").replace("+00:00", "Z")


def timestamp_literal(dt: datetime, like: DataType | None = None) -> Column:
    """Build a timestamp literal. Pass the compared column's type as ``like`` to allow predicate pushdown."""
    if isinstance(like, TimestampNTZType):
        return F.lit(as_utc(dt).replace(tzinfo=None).isoformat()).cast(like)
    return F.timestamp_micros(F.lit(to_micros(dt)))


def as_instant(time: Column, data_type: DataType) -> Column:
    """Normalize a TIMESTAMP or TIMESTAMP_NTZ column to TIMESTAMP, treating NTZ values as UTC."""
    if not isinstance(data_type, TimestampNTZType):
        return time
    return F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", timestamp_literal(_EPOCH, data_type), time)
    )


def local_date(time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the date of a timestamp in ``zone``."""
    seconds = F.unix_seconds(F.from_utc_timestamp(time, zone))
    return F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))


def local_month(time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the first day of a timestamp's month in ``zone``."""
    return F.trunc(local_date(time, zone), "month")


def month_label(time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Format a timestamp's month in ``zone`` as ``YYYY-MM``, or ``undated`` for null."""
    return F.coalesce(
        F.substring(local_date(time, zone).cast("string"), 1, 7), F.lit(UNDATED)
    )


def day_start(day: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the timestamp at which a date begins in ``zone``."""
    return F.to_utc_timestamp(
        F.timestamp_seconds(F.unix_date(day).cast("long") * _SECONDS_PER_DAY), zone
    )


def interval_start(time: Column, seconds: int) -> Column:
    """Floor a timestamp to the start of its fixed-length interval, aligned to the Unix epoch."""
    epoch_seconds = F.unix_seconds(time)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def iso_text(time: Column) -> Column:
    """An instant as UTC text with milliseconds, such as ``2025-04-01T17:30:00.000Z``."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
    return F.when(time.isNotNull(), F.to_csv(F.struct(time), options))
