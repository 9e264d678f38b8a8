"""Spending, value, segment and age features for marketing profiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import sum_columns
from tallymill.functions.labels import first_match, label_by_upper_bound
from tallymill.functions.numbers import finite_or_null, or_zero
from tallymill.functions.text import matches
from tallymill.operators.reshape import require_columns
from tallymill.sources.formats import CsvPath, read_csv_with_header
from tallymill.sources.schemas import TABLE_SCHEMAS

CAMPAIGN_YEAR = 2024
SPENDING_COLUMNS = tuple(
    name for name in TABLE_SCHEMAS["campaign_customers"] if name.startswith("mnt_")
)
PURCHASE_COLUMNS = tuple(
    name for name in TABLE_SCHEMAS["campaign_customers"] if name.startswith("num_")
)
SEGMENTS = ("Premium", "High-Income", "Middle-Income", "Budget")
EDUCATION_LEVELS = ("Basic", "2n Cycle", "Graduation", "Master", "PhD")
AGE_GROUPS = {"Young": 30, "Middle-Aged": 45, "Senior": 60, "Elder": 100}
"""Inclusive upper bound of each age group."""


def read_profiles(spark: SparkSession, path: CsvPath) -> DataFrame:
    """Read profiles from a TSV file with a header, failing fast if a column is missing."""
    return read_csv_with_header(
        spark, path, TABLE_SCHEMAS["campaign_customers"], sep="\t"
    )


def age(year: int = CAMPAIGN_YEAR) -> Column:
    """Compute the age reached in the given year, without range validation."""
    return F.try_subtract(F.lit(year), "year_birth")


def total_spending() -> Column:
    """Sum spending across all product categories, treating nulls as 0."""
    return sum_columns(or_zero(name).cast("long") for name in SPENDING_COLUMNS)


def income_segment() -> Column:
    """Assign one of `SEGMENTS` by income, then spending. Missing income maps to 'Budget'."""
    premium, high, middle, budget = SEGMENTS
    income = finite_or_null("income")
    rules = {
        premium: (income > 75_000) & (total_spending() > 1_000),
        high: income > 75_000,
        middle: income > 40_000,
    }
    return first_match(rules, budget)


def customer_features(profiles: DataFrame, year: int = CAMPAIGN_YEAR) -> DataFrame:
    """Build one row of features per profile.

    `lifetime_value` is twice the purchase count times the mean of the non-null spending columns.
    Ratios are null where an input is missing or the divisor is zero.
    """
    required_columns = ("person_id", "year_birth", "education", "income")
    require_columns(profiles, (*required_columns, *SPENDING_COLUMNS, *PURCHASE_COLUMNS))
    income = finite_or_null("income")
    customer_age = F.col("age")
    spending = F.col("total_spending")
    non_null_count = sum_columns(
        F.isnotnull(name).cast("int") for name in SPENDING_COLUMNS
    )
    purchase_count = sum_columns(
        or_zero(name).cast("long") for name in PURCHASE_COLUMNS
    )
    education_scores = {
        score: matches("education", f"(?iu){level}")
        for score, level in enumerate(EDUCATION_LEVELS, start=1)
    }
    return profiles.withColumns(
        {"age": age(year), "total_spending": total_spending()}
    ).select(
        "person_id",
        spending,
        (F.try_divide(spending, non_null_count) * purchase_count * 2).alias(
            "lifetime_value"
        ),
        income_segment().alias("customer_segment"),
        customer_age,
        F.when(customer_age > 0, label_by_upper_bound(customer_age, AGE_GROUPS)).alias(
            "age_group"
        ),
        first_match(education_scores).alias("education_score"),
        F.try_divide(income, customer_age).alias("income_per_age"),
        F.try_divide(spending, income).alias("spending_efficiency"),
        (income / 1000 + customer_age / 10).alias("value_score"),
    )
