"""Fragments for the `sql` modules of the other packages.

Those modules state in plain DuckDB SQL what each query returns, with no thought for scale. The
tests run both forms over the same tables and compare them; the jobs themselves never use them.
"""

SPACE = r"[\t-\r\x{85}\pZ]"
NON_SPACE = r"[^\t-\r\x{85}\pZ]"
DATE = "([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    """The text as the given type if it wholly matches the pattern, else null."""
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS {data_type}), NULL)"


def day(text: str) -> str:
    """A well-formed date, else null."""
    return cast_if_matches(text, DATE, "DATE")


def time(text: str) -> str:
    """A well-formed time, else null."""
    return cast_if_matches(text, f"{DATE} {TIME_OF_DAY_PATTERN}", "TIMESTAMP")


def count(text: str) -> str:
    """A well-formed count, else null."""
    return cast_if_matches(text, "[0-9]+", "INTEGER")


def amount(text: str, signed: bool = False) -> str:
    """A well-formed amount, else null."""
    return cast_if_matches(
        text, ("-?" if signed else "") + r"[0-9]+\.?[0-9]*", "DECIMAL(10,2)"
    )


def finite_or_null(value: str) -> str:
    """The double unless it is NaN or infinite."""
    return f"if(isfinite({value}), {value}, NULL)"


def strip_whitespace(text: str) -> str:
    """The text without outer white space."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def round_quotient(numerator: str, denominator: str, places: int = 2) -> str:
    """The exact quotient of numbers with up to six decimals, rounded half away from zero."""
    top, bottom = (
        f"(({side})::DECIMAL(30,6) * 1000000)::HUGEINT"
        for side in (numerator, denominator)
    )
    units = f"(2 * {10**places} * abs({top}) + abs({bottom})) // nullif(2 * abs({bottom}), 0)"
    return f"((sign({top}) * sign({bottom}) * ({units}))::DECIMAL(30,0) * {10**-places:.{places}f})"
