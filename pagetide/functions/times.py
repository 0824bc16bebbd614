"""Time arithmetic in UTC.

All calculations use microseconds since the epoch, so results are independent of the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Reports cover six hours and end one full hour before the current hour, to allow for late-arriving events.
REPORT_HOURS = 6
REPORT_LAG_HOURS = 1

# Components of an ISO 8601 timestamp.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def floor_divide(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity. The divisor must be positive."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def time_bucket_index(instant: Column | str, width: timedelta) -> Column:
    """Return the index of the time bucket of size ``width`` that contains ``instant``, counted from the epoch."""
    return floor_divide(F.unix_micros(instant), to_micros(width))


def hour_start(instant: Column | str) -> Column:
    """Truncate ``instant`` to the start of its UTC hour."""
    return F.timestamp_micros(time_bucket_index(instant, HOUR) * to_micros(HOUR))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return F.date_from_unix_date(time_bucket_index(instant, DAY).cast("int"))


def add_hours(instant: Column | str, hours: Column | int) -> Column:
    """Add ``hours``, which may be negative, to ``instant``."""
    return F.timestamp_micros(F.unix_micros(instant) + hours * to_micros(HOUR))


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """Return the time from ``start`` to ``end`` in whole units, rounded towards negative infinity."""
    return floor_divide(F.unix_micros(end) - F.unix_micros(start), to_micros(unit))


def format_utc(instant: Column | str) -> Column:
    """Format ``instant`` as ``yyyy-MM-dd HH:mm:ss`` in UTC, with fractional seconds if they are non-zero."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (epoch + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(instant)).cast(
        "string"
    )


def iso_text(instant: Column | str) -> Column:
    """Format ``instant`` for reports: ISO 8601 in UTC, truncated to milliseconds, six fractional digits or none."""
    seconds = F.translate(
        format_utc(F.timestamp_seconds(time_bucket_index(instant, SECOND))), " ", "T"
    )
    millis = F.pmod(time_bucket_index(instant, MILLISECOND), F.lit(1000))
    fraction = F.lpad((millis * 1000).cast("string"), 6, "0")
    return F.when(millis == 0, seconds).otherwise(
        F.concat(seconds, F.lit("."), fraction)
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone. Return null for any other input.

    The format is validated first because Spark's cast also accepts a bare year, and interprets a time without
    a date as today.
    """
    with_timezone = (
        F.when(
            text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
        )
        .when(
            text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
        )
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_timezone.try_cast("timestamp")


def as_utc(instant: datetime) -> datetime:
    """Convert ``instant`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        instant.replace(tzinfo=UTC)
        if instant.tzinfo is None
        else instant.astimezone(UTC)
    )


def start_of_day(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(day, time(), UTC)


@dataclass(frozen=True)
class TimeRange:
    """A half-open time interval from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def holds(self, column: str) -> Column:
        """Return a range predicate on the untransformed column, so that Spark can push it down to the scan."""
        return (F.col(column) >= F.lit(as_utc(self.start))) & (
            F.col(column) < F.lit(as_utc(self.end))
        )

    def shifted(self, offset: timedelta) -> TimeRange:
        """Return a range of the same length, shifted forward by ``offset``."""
        return TimeRange(as_utc(self.start) + offset, as_utc(self.end) + offset)

    def dates(self) -> tuple[date, date]:
        """Return the first and last UTC dates that the range overlaps."""
        return as_utc(self.start).date(), (as_utc(self.end) - MICROSECOND).date()


def floor_hour(instant: datetime) -> datetime:
    """Truncate ``instant`` to the start of its UTC hour."""
    return as_utc(instant).replace(minute=0, second=0, microsecond=0)


def report_range(
    as_of: datetime, hours: int = REPORT_HOURS, lag_hours: int = REPORT_LAG_HOURS
) -> TimeRange:
    """Return the window covered by a report generated at ``as_of``. By default, 12:30 gives 05:00 to 11:00."""
    end = floor_hour(as_of) - lag_hours * HOUR
    return TimeRange(end - hours * HOUR, end)
