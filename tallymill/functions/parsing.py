"""Strict parsers for raw strings. Malformed values become null instead of raising.

Spark's casts alone are too lenient for staged data: they trim whitespace and accept `2024-3`,
`1e3` or `+1`. Each parser therefore validates the full, untrimmed string before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column

# Reject year 0: Spark accepts it, but it does not exist in the calendar or most other tools.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
DECIMAL_PATTERN = r"[0-9]++\.?[0-9]*+"


def cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast `text` to `data_type` if it fully matches `pattern` and fits the type, else return null."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid `yyyy-MM-dd` date."""
    return cast_if_matches(text, DATE_PATTERN, "date")


def parse_time(text: ColumnOrName) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` timestamp without a time zone."""
    return cast_if_matches(
        text, f"{DATE_PATTERN} {TIME_OF_DAY_PATTERN}", "timestamp_ntz"
    )


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` with up to six fractional digits, ignoring a trailing `Z`."""
    return cast_if_matches(
        text,
        rf"{DATE_PATTERN}T{TIME_OF_DAY_PATTERN}(?:\.[0-9]{{1,6}})?Z?",
        "timestamp_ntz",
    )


def parse_count(text: ColumnOrName) -> Column:
    """Parse a digits-only string as an integer below 2^31."""
    return cast_if_matches(text, "0*[0-9]{1,10}", "int")


def parse_amount(text: ColumnOrName, signed: bool = False) -> Column:
    """Parse digits with an optional decimal point as an amount below 10^8, rounded to cents.

    Set `signed` to allow a leading minus sign, e.g. for refunds.
    """
    return cast_if_matches(
        text, ("-?" if signed else "") + DECIMAL_PATTERN, "decimal(10,2)"
    )
