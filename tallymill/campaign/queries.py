"""Marketing queries over the `campaign_customers` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.campaign import income
from tallymill.campaign.audiences import select_audiences
from tallymill.campaign.segment_etl import run_segment_etl
from tallymill.plans.scratch import new_scratch_dir
from tallymill.sources.tables import read_table

AUDIENCES = {
    "working_affluent": "income > :affluent AND age BETWEEN :youngest AND :oldest",
    "wealthy_graduates": "income > :wealthy AND education = 'Graduation'",
    "advanced_degrees": "income > :comfortable AND education IN ('PhD', 'Master')",
}
AUDIENCE_VALUES = {
    "comfortable": 50_000,
    "affluent": 60_000,
    "wealthy": 75_000,
    "youngest": 25,
    "oldest": 55,
}
VALUE_FORMULA = "income / 1000 + age / 10"


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_customers")


def customer_segment_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ETL and return the loaded customers with their value segment and age group."""
    return run_segment_etl(
        _read_profiles(spark, data_dir), new_scratch_dir(spark, "customer-segments")
    )


def campaign_education_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise income and age per education level, with exact income quartiles."""
    return income.summarize_income_by_education(_read_profiles(spark, data_dir))


def campaign_income_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean income by education level and segment."""
    return income.education_segment_pivot(_read_profiles(spark, data_dir))


def campaign_rolling_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling mean income over a 100-profile window ordered by income."""
    return income.rolling_income(_read_profiles(spark, data_dir))


def campaign_population_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customers and income overall, by education and by segment."""
    return income.population_shares(_read_profiles(spark, data_dir))


def campaign_household_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customers and income by marital status and birth decade (exposes invalid years)."""
    decade = F.concat(F.floor(F.col("year_birth") / 10) * 10, F.lit("s"))
    facets = {"marital_status": F.col("marital_status"), "birth_decade": decade}
    return income.population_shares(_read_profiles(spark, data_dir), facets)


def campaign_audience_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of the three predefined audiences with their value scores."""
    return select_audiences(
        _read_profiles(spark, data_dir), AUDIENCES, AUDIENCE_VALUES, VALUE_FORMULA
    )
