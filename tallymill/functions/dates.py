"""Date and time arithmetic on naive timestamps, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.functions.numbers import floor_div

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: datetime | None) -> Column:
    """Build a TIMESTAMP_NTZ literal. Plain `F.lit` would apply the system time zone."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def duration(value: timedelta) -> Column:
    """Build an interval literal."""
    return F.expr(f"INTERVAL '{value.total_seconds():.6f}' SECOND")


def date_key(date: ColumnOrName) -> Column:
    """Return the date as a yyyymmdd integer."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def day_name(date: ColumnOrName) -> Column:
    """Return the full English weekday name."""
    return F.date_format(date, "EEEE")


def month_name(date: ColumnOrName) -> Column:
    """Return the full English month name."""
    return F.date_format(date, "MMMM")


def is_weekend(date: ColumnOrName) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return F.weekday(date) >= 5


def day_type(date: ColumnOrName) -> Column:
    """Label the date as 'Weekend' or 'Weekday'."""
    return F.when(is_weekend(date), "Weekend").otherwise("Weekday")


def whole_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count complete months from `start` to `end`: 31 January to 29 February gives 0."""
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return months - (F.dayofmonth(end) < F.dayofmonth(start)).cast("int")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed seconds as an exact decimal, negative if `end` precedes `start`."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_second(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, rounded down."""
    timestamp = as_column(timestamp)
    date = timestamp.cast("date")
    return F.unix_date(date).cast("long") * 86_400 + (
        timestamp - date.cast("timestamp_ntz")
    ).cast("long")


def from_epoch_second(epoch_seconds: ColumnOrName) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return timestamp_ntz_lit(EPOCH) + duration(timedelta(seconds=1)) * as_column(
        epoch_seconds
    )


def period_number(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the index of the epoch-aligned period (e.g. minute or hour) containing the timestamp."""
    return floor_div(epoch_second(timestamp), whole_seconds(interval))


def period_start(period_index: ColumnOrName, interval: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return from_epoch_second(as_column(period_index) * whole_seconds(interval))


def whole_seconds(interval: timedelta) -> int:
    """Convert the interval to seconds, raising ValueError unless that is a positive integer."""
    seconds, remainder = divmod(interval, timedelta(seconds=1))
    if remainder or seconds < 1:
        raise ValueError(f"expected a positive number of whole seconds, got {interval}")
    return seconds
