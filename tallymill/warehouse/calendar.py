"""The date dimension and its calendar configuration."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.functions.dates import date_key, day_name, is_weekend, month_name
from tallymill.functions.parsing import parse_date

UNKNOWN_DATE_KEY = 19000101


class Holiday(NamedTuple):
    """A fixed-date annual holiday, or one occurrence of a movable holiday if `year` is set."""

    name: str
    month: int
    day: int
    year: int | None = None

    def falls_on(self, date_col: Column) -> Column:
        """Return whether this holiday falls on the given date."""
        is_same_day = (F.month(date_col) == self.month) & (
            F.dayofmonth(date_col) == self.day
        )
        return (
            is_same_day
            if self.year is None
            else is_same_day & (F.year(date_col) == self.year)
        )


HOLIDAYS = (
    Holiday("New Year", 1, 1),
    Holiday("May Day", 5, 1),
    Holiday("Christmas Day", 12, 25),
)


@dataclass(frozen=True)
class Calendar:
    """The warehouse's inclusive date range, fiscal year start and holidays."""

    first_day: date = date(2020, 1, 1)
    last_day: date = date(2025, 12, 31)
    fiscal_start_month: int = 4
    holidays: tuple[Holiday, ...] = HOLIDAYS

    def covers(self, column: str) -> Column:
        """Return whether a string column is within the date range. Supports predicate pushdown."""
        return F.col(column).between(
            self.first_day.isoformat(), self.last_day.isoformat()
        )

    def parse(self, column: str) -> Column:
        """Parse a string column as a date, returning null if it is malformed or out of range."""
        return F.when(self.covers(column), parse_date(column))

    def holiday_name(self, date_col: Column) -> Column:
        """Return the name of the first listed holiday on the date, or null if there is none."""
        names = [
            F.when(holiday.falls_on(date_col), holiday.name)
            for holiday in self.holidays
        ]
        return F.coalesce(*names, F.lit(None).cast("string"))

    def days(self, spark: SparkSession, today: date | None) -> DataFrame:
        """Generate one row per calendar day, with date and holiday attributes."""
        offsets = spark.range(
            (self.last_day - self.first_day).days + 1, numPartitions=1
        )
        day = F.date_add(F.lit(self.first_day), F.col("id").cast("int"))
        dates_df = with_date_attributes(
            offsets.select(day.alias("day")), self.fiscal_start_month, today
        )
        holiday_name = self.holiday_name(F.col("date_actual"))
        return dates_df.withColumns(
            {"is_holiday": holiday_name.isNotNull(), "holiday_name": holiday_name}
        )


DEFAULT_CALENDAR = Calendar()


def with_date_attributes(
    df: DataFrame, fiscal_start_month: int, today: date | None = None
) -> DataFrame:
    """Derive week, month, quarter, fiscal and relative date attributes from the `day` column.

    Weeks are ISO weeks, from Monday (1) to Sunday (7). A fiscal year is named after the year it
    starts in. The `is_current_` flags are relative to `today`, and are false if it is None.
    """
    day = F.col("day")
    week_start = F.date_sub(day, F.weekday(day))
    quarter_start = F.trunc(day, "quarter")
    fiscal_date = F.add_months(day, 1 - fiscal_start_month)
    as_of_date = F.lit(today).cast("date")
    attributes = {
        "date_key": date_key(day),
        "date_actual": day,
        "day_of_week": F.weekday(day) + 1,
        "day_name": day_name(day),
        "day_of_month": F.dayofmonth(day),
        "day_of_year": F.dayofyear(day),
        "week_of_year": F.weekofyear(day),
        "month_number": F.month(day),
        "month_name": month_name(day),
        "quarter_number": F.quarter(day),
        "quarter_name": F.format_string("Q%d", F.quarter(day)),
        "year_number": F.year(day),
        "is_weekend": is_weekend(day),
        "fiscal_year": F.year(fiscal_date),
        "fiscal_quarter": F.quarter(fiscal_date),
        "fiscal_month": F.month(fiscal_date),
        "week_start_date": week_start,
        "week_end_date": F.date_add(week_start, 6),
        "month_start_date": F.trunc(day, "month"),
        "month_end_date": F.last_day(day),
        "quarter_start_date": quarter_start,
        "quarter_end_date": F.last_day(F.add_months(quarter_start, 2)),
        "is_current_day": day.eqNullSafe(as_of_date),
        **{
            f"is_current_{period}": F.trunc(day, period).eqNullSafe(
                F.trunc(as_of_date, period)
            )
            for period in ("month", "quarter", "year")
        },
    }
    return df.select(*alias_columns(attributes))
