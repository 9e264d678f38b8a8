"""Customer segment summaries, data quality insights and recommendations."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import collect_sorted_list
from tallymill.functions.labels import first_match, matching_labels
from tallymill.functions.numbers import money_mean, money_sum, or_zero, percent
from tallymill.operators.reshape import merge_summaries
from tallymill.quality.gate import summarize_quality_log
from tallymill.sources.stored import StoredTable

MIN_CHAMPION_PERCENT = 20
MAX_AT_RISK_PERCENT = 25
MIN_MEAN_QUALITY = 0.95


def segment_summary(profiles_df: DataFrame) -> DataFrame:
    """Aggregate metrics per segment, flag the top segment by revenue and add recommendations."""
    segment = F.col("customer_segment")
    share = F.col("share_percent")
    customer_count = F.count("*")
    revenue = money_sum("total_spent")
    revenue_window = Window.orderBy(revenue.desc(), segment)
    recommendation_rules = {
        "customer_retention": (segment == "Champions") & (share < MIN_CHAMPION_PERCENT),
        "customer_winback": (segment == "At Risk") & (share > MAX_AT_RISK_PERCENT),
    }
    return (
        profiles_df.groupBy(segment)
        .agg(
            customer_count.alias("customer_count"),
            percent(
                customer_count, F.sum(customer_count).over(Window.partitionBy())
            ).alias("share_percent"),
            revenue.alias("segment_revenue"),
            money_mean("total_spent").alias("avg_customer_value"),
            F.avg("total_orders").alias("avg_orders_per_customer"),
            (F.row_number().over(revenue_window) == 1).alias("is_top"),
        )
        .withColumn("recommendation", first_match(recommendation_rules))
    )


def publish_insights(
    profiles_df: DataFrame, output_dir: str, run_date: date
) -> DataFrame:
    """Write the `segment_summary` table and the JSON `insights_report`, and return the summary.

    If `output_dir` has a `quality_log`, the report also summarises its entries for `run_date`.
    """
    spark = profiles_df.sparkSession
    table = StoredTable(spark, f"{output_dir}/segment_summary")
    segments_df = table.replace(segment_summary(profiles_df))

    def get_segment_share(segment: str) -> Column:
        return or_zero(
            F.max(F.when(F.col("customer_segment") == segment, F.col("share_percent")))
        )

    report_df = segments_df.agg(
        F.lit(run_date).alias("execution_date"),
        collect_sorted_list(F.struct("*")).alias("customer_segments"),
        F.max_by("customer_segment", "is_top").alias("top_segment"),
        get_segment_share("Champions").alias("champions_percent"),
        get_segment_share("At Risk").alias("at_risk_percent"),
    )
    recommendation_rules = {
        "customer_retention": F.col("champions_percent") < MIN_CHAMPION_PERCENT,
        "customer_winback": F.col("at_risk_percent") > MAX_AT_RISK_PERCENT,
    }
    log_df = StoredTable(spark, f"{output_dir}/quality_log").read_if_present()
    if log_df is not None:
        checks_df = summarize_quality_log(log_df, run_date)
        quality_df = checks_df.agg(
            collect_sorted_list(F.struct("*")).alias("quality_checks"),
            F.avg("avg_score").alias("mean_quality"),
        )
        report_df = merge_summaries(report_df, quality_df)
        recommendation_rules["data_quality_review"] = (
            F.col("mean_quality") < MIN_MEAN_QUALITY
        )
    insights_df = report_df.withColumn(
        "recommendations", matching_labels(recommendation_rules)
    )
    StoredTable(spark, f"{output_dir}/insights_report", "json").replace(insights_df)
    return segments_df
