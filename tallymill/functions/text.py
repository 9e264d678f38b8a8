"""Unicode-aware string functions. Spark's `trim` and `initcap` only treat spaces as separators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column

SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def has_content(text: ColumnOrName) -> Column:
    """Check whether the string contains a non-whitespace character."""
    return as_column(text).rlike(NON_SPACE)


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def word_count(text: ColumnOrName) -> Column:
    """Count whitespace-separated words."""
    return F.regexp_count(text, F.lit(f"{NON_SPACE}+"))


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each sequence of cased letters: "o'hara 2nd" becomes "O'Hara 2Nd"."""

    def capitalize(token: Column) -> Column:
        first_char = F.substring(token, 1, 1)
        # Lowercase the whole token, because the form of a Greek sigma depends on what precedes it.
        suffix = F.substr(F.lower(token), F.length(F.lower(first_char)) + 1)
        return F.when(
            first_char.rlike(r"\p{LC}"), F.concat(F.upper(first_char), suffix)
        ).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{LC}++|\P{LC}++"), 0)
    return F.array_join(F.transform(tokens, capitalize), "")


def is_trimmed_title_case(text: ColumnOrName) -> Column:
    """Check whether the string is trimmed and each sequence of cased letters is in title case."""
    invalid_patterns = (
        rf"\A{SPACE}",
        rf"{SPACE}\z",
        r"(?:\A|\P{LC})\p{Ll}",
        r"\p{LC}[\p{Lu}\p{Lt}]",
    )
    return ~as_column(text).rlike("|".join(invalid_patterns))


def sort_comma_list(text: ColumnOrName) -> Column:
    """Trim and sort the items of a comma-separated list, keeping duplicates and empty items."""
    return F.array_join(F.sort_array(F.transform(F.split(text, ","), strip)), ", ")


def compact_number(number: ColumnOrName) -> Column:
    """Format a count compactly for display, e.g. 950, 12.3K or 4.5M."""
    number = as_column(number)
    return (
        F.when(number >= 1_000_000, F.format_string("%.1fM", number / 1e6))
        .when(number >= 1_000, F.format_string("%.1fK", number / 1e3))
        .otherwise(number.cast("string"))
    )
