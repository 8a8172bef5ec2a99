"""UTC date and time helpers that use epoch offsets to be independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    dayofweek,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    trim,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000
LOOKBACK_DAYS = 365

# Range of full years that fit in the 64-bit nanosecond timestamps pandas uses to read a layer.
MIN_YEAR = 1678
MAX_YEAR = 2261


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. A naive datetime is assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time.min, UTC)


def timestamp_lit(moment: datetime) -> Column:
    """Create a timestamp literal, treating a naive datetime as UTC."""
    return lit(as_utc(moment))


def from_epoch_millis(millis: Column, first_year: int = MIN_YEAR) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range (e.g. microseconds)."""
    start, end = (
        int(utc_midnight(date(y, 1, 1)).timestamp()) for y in (first_year, MAX_YEAR + 1)
    )
    return when(millis.between(1000 * start, 1000 * end - 1), timestamp_millis(millis))


def parse_utc(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no time zone. Other input returns null."""
    suffixes = (" 00:00:00Z", "Z", ":00Z", "")
    candidates = (
        concat(trim(text), lit(suffix)).try_cast("timestamp") for suffix in suffixes
    )
    # Require a date, since Spark would fill in the current date for a time-only string.
    return when(text.rlike(r"\A *\d{4}-\d\d-\d\d"), coalesce(*candidates))


def to_epoch_hour(moment: Column) -> Column:
    """Return the number of whole hours since the epoch."""
    return floor(unix_seconds(moment) / SECONDS_PER_HOUR)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of an epoch hour (see `to_epoch_hour`)."""
    return timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def floor_to_hours(moment: Column, hours: int = 1, origin: int = 0) -> Column:
    """Floor a timestamp to an `hours`-long bucket, with buckets aligned to epoch hour `origin`."""
    epoch_hour = to_epoch_hour(moment)
    return from_epoch_hour(epoch_hour - pmod(epoch_hour - origin, lit(hours)))


def add_hours(moment: Column, hours: int) -> Column:
    """Add elapsed hours to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(moment) + hours * MICROS_PER_HOUR)


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(to_epoch_hour(moment) / 24).cast("int"))


def utc_month(moment: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(moment), "month")


def calendar_features(moment: Column) -> dict[str, Column]:
    """Return columns for the UTC hour of day, day of week (Sunday is 1) and month."""
    return {
        "hour": pmod(to_epoch_hour(moment), lit(24)).cast("int"),
        "day_of_week": dayofweek(utc_date(moment)),
        "month": month(utc_date(moment)),
    }


def lookback_start(as_of: datetime, days: int = LOOKBACK_DAYS) -> datetime:
    """Return the inclusive start of the lookback window."""
    return as_utc(as_of) - timedelta(days=days)


def in_lookback(moment: Column, as_of: datetime, days: int = LOOKBACK_DAYS) -> Column:
    """Check whether a timestamp is between `days` days before `as_of` and `as_of`, inclusive."""
    return moment.between(
        timestamp_lit(lookback_start(as_of, days)), timestamp_lit(as_of)
    )
