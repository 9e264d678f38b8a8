"""Daily ETL that assigns each customer a value segment and an age group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.campaign.features import CAMPAIGN_YEAR, age, total_spending
from tallymill.functions.labels import first_match
from tallymill.functions.numbers import or_zero
from tallymill.plans.runlog import LoggedRun
from tallymill.sources.stored import StoredTable

HIGH_VALUE, REGULAR = "High Value", "Regular"
HIGH_VALUE_AMOUNT = 300


def extract(profiles: DataFrame, year: int = CAMPAIGN_YEAR) -> DataFrame:
    """Extract each customer's age and total spending."""
    return profiles.select(
        "person_id", age(year).alias("age"), total_spending().alias("purchase_amount")
    )


def with_segments(customers: DataFrame) -> DataFrame:
    """Add value segment and age group columns. A null age maps to 'Senior'."""
    is_high_value = F.col("purchase_amount") > HIGH_VALUE_AMOUNT
    age_groups = {"Young": F.col("age") < 30, "Middle": F.col("age") < 50}
    return customers.withColumns(
        {
            "customer_segment": first_match({HIGH_VALUE: is_high_value}, REGULAR),
            "age_group": first_match(age_groups, "Senior"),
        }
    )


def load_summary(customers: DataFrame) -> DataFrame:
    """Return one row with the customer count, total revenue and a map of counts per segment."""
    segments = [HIGH_VALUE, REGULAR]
    segment_counts = [
        F.count_if(F.col("customer_segment") == segment) for segment in segments
    ]
    return customers.agg(
        F.count("*").alias("total_customers"),
        or_zero(F.sum("purchase_amount")).alias("total_revenue"),
        F.map_from_arrays(F.lit(segments), F.array(*segment_counts)).alias("segments"),
    )


def run_segment_etl(
    profiles: DataFrame,
    output_dir: str,
    year: int = CAMPAIGN_YEAR,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite the `extracted` and `transformed` CSV tables and the `load_summary` JSON table.

    Each stage reads the previous stage's output. A failed stage is retried once, and rerunning
    with the same `run_id` resumes from that stage. Returns the transformed customers.
    """
    spark = profiles.sparkSession
    extracted = StoredTable(spark, f"{output_dir}/extracted", "csv")
    transformed = StoredTable(spark, f"{output_dir}/transformed", "csv")
    summary = StoredTable(spark, f"{output_dir}/load_summary", "json")
    with LoggedRun(spark, output_dir, run_id, retries=1) as run:
        run.step("extract", lambda: extracted.replace(extract(profiles, year)))
        run.step(
            "transform", lambda: transformed.replace(with_segments(extracted.read()))
        )
        run.step("load", lambda: summary.replace(load_summary(transformed.read())))
    return transformed.read()
