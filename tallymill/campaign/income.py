"""Income statistics for marketing profiles. Education levels are grouped by exact match."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.campaign.features import CAMPAIGN_YEAR, SEGMENTS, age, income_segment
from tallymill.functions.columns import record
from tallymill.functions.numbers import finite_or_null, or_zero, percent
from tallymill.operators.ordering import POSITION, order_rows
from tallymill.operators.quantiles import exact_quantiles
from tallymill.operators.reshape import nullify_non_finite, merge_summaries
from tallymill.sources.formats import normalise_header


def summarize_income_by_education(
    profiles: DataFrame, year: int = CAMPAIGN_YEAR
) -> DataFrame:
    """Compute income statistics and mean age per education level.

    The statistics are count, mean, sample standard deviation, min, max and exact quartiles.
    """
    valid_df = nullify_non_finite(profiles.filter(F.col("education").isNotNull()))
    stats_df = valid_df.groupBy("education").agg(
        F.count("income").alias("income_count"),
        F.avg("income").alias("income_mean"),
        F.stddev_samp("income").alias("income_std"),
        F.avg(age(year)).alias("age_mean"),
    )
    probabilities = {
        "income_min": 0.0,
        "income_q1": 0.25,
        "income_median": 0.5,
        "income_q3": 0.75,
        "income_max": 1.0,
    }
    quartiles_df = exact_quantiles(valid_df, ["education"], "income", probabilities)
    return merge_summaries(stats_df, quartiles_df, on=["education"]).select(
        *stats_df.drop("age_mean").columns, *probabilities, "age_mean"
    )


def education_segment_pivot(profiles: DataFrame) -> DataFrame:
    """Pivot mean income by education level (rows) and segment (columns), keeping empty segments."""
    return (
        nullify_non_finite(profiles)
        .dropna(subset=["education", "income"])
        .withColumn("segment", income_segment())
        .groupBy("education")
        .pivot("segment", list(SEGMENTS))
        .avg("income")
        .toDF("education", *map(normalise_header, SEGMENTS))
    )


def rolling_income(profiles: DataFrame, window_size: int = 100) -> DataFrame:
    """Compute a trailing mean of income over `window_size` profiles, ordered by income.

    The window includes the current row. Null incomes sort last and count towards the window size.
    """

    def compute_rolling_mean(window_spec: WindowSpec) -> dict[str, Column]:
        frame = window_spec.rowsBetween(1 - window_size, Window.currentRow)
        return {"rolling_income_avg": F.avg("income").over(frame)}

    income_df = nullify_non_finite(profiles.select("person_id", "income"))
    ordered = order_rows(income_df, [F.asc_nulls_last("income"), "person_id"])
    return ordered.moving(window_size - 1, compute_rolling_mean).rows.drop(POSITION)


def population_shares(
    profiles: DataFrame, facets: dict[str, Column] | None = None
) -> DataFrame:
    """Aggregate customer count, percentage share and income, overall and per facet label.

    Facets default to education and segment. Null labels are dropped, and missing incomes count
    as 0 in `avg_income`.
    """
    facets = facets or {"education": F.col("education"), "segment": income_segment()}
    labels = [
        record(facet=F.lit(name), label=label)
        for name, label in {"all": F.lit("all"), **facets}.items()
    ]
    totals_df = (
        profiles.select(F.inline(F.array(*labels)), "income")
        .dropna(subset="label")
        .groupBy("facet", "label")
        .agg(
            F.count("*").alias("customers"),
            or_zero(F.sum(finite_or_null("income"))).alias("total_income"),
        )
    )
    return totals_df.select(
        "facet",
        "label",
        "customers",
        percent("customers", profiles.agg(F.count("*")).scalar()).alias(
            "share_percent"
        ),
        "total_income",
        (F.col("total_income") / F.col("customers")).alias("avg_income"),
    )
