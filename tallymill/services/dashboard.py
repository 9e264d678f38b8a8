"""Export dashboard data as nested JSON and build the daily report from that export."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import collect_sorted_list
from tallymill.functions.dates import duration, timestamp_ntz_lit
from tallymill.functions.labels import first_match
from tallymill.functions.numbers import or_zero
from tallymill.functions.text import compact_number
from tallymill.operators.reshape import merge_summaries, union_with_labels
from tallymill.plans.together import run_concurrently
from tallymill.services.health import DEGRADED, HEALTHY, UNHEALTHY, HealthHistory
from tallymill.services.snapshot import refresh_snapshot
from tallymill.sources.stored import StoredTable

MAX_DISPLAYED_ALERTS = 10
MAX_ALERT_AGE = timedelta(hours=24)
FRESHNESS_WINDOW = timedelta(hours=1)
HEAD, COUNTRY = "head", "country"


def dashboard_records(
    countries: DataFrame,
    performance: DataFrame,
    alerts: DataFrame,
    as_of: datetime | None,
) -> DataFrame:
    """Build the dashboard records, with a schema independent of the number of countries.

    The `record` column gives the row type. A single 'head' row holds the latest health check as
    `api_performance` and the most recent open `alerts`. Each 'country' row holds one `country`
    struct. All rows include `as_of`.
    """
    labeled_countries = countries.withColumn("cases_label", compact_number("cases"))
    country_records = labeled_countries.select(
        F.struct(*labeled_countries.columns).alias("country")
    )

    checked_at = F.col("checked_at")
    success_rate = F.col("success_rate")
    avg_latency = F.col("avg_response_time")
    indicator = first_match(
        {
            HEALTHY: (success_rate > 0.98) & (avg_latency < 2),
            DEGRADED: success_rate > 0.9,
        },
        UNHEALTHY,
    )
    service_struct = F.struct(*performance.columns, indicator.alias("indicator"))
    latest_checks = performance.filter(
        checked_at == performance.agg(F.max(checked_at)).scalar()
    )
    service_summary = latest_checks.agg(
        collect_sorted_list(service_struct).alias("api_performance")
    )

    age = timestamp_ntz_lit(as_of) - checked_at
    is_open = ~F.col("resolved") & (age < duration(MAX_ALERT_AGE))
    latest_alerts = (
        alerts.filter(is_open).orderBy(age, "api_name").limit(MAX_DISPLAYED_ALERTS)
    )
    sortable_alert = F.struct(
        age.alias("age"), "api_name", F.struct(*alerts.columns).alias("alert")
    )
    open_alerts = latest_alerts.agg(
        collect_sorted_list(sortable_alert)["alert"].alias("alerts")
    )

    header = merge_summaries(service_summary, open_alerts)
    records = union_with_labels("record", {HEAD: header, COUNTRY: country_records})
    return records.select(timestamp_ntz_lit(as_of).alias("as_of"), "*")


def daily_report(records: DataFrame) -> DataFrame:
    """Summarize dashboard coverage, freshness, quality, health and open alerts in one row."""
    is_fresh = F.col("country.last_updated") > F.col("as_of") - duration(
        FRESHNESS_WINDOW
    )
    country_summary = records.agg(
        F.max("as_of").alias("as_of"),
        F.count("country").alias("countries_monitored"),
        F.count_if(is_fresh).alias("countries_updated_recently"),
        or_zero(F.avg("country.data_quality_score")).alias("average_data_quality"),
    )
    healthy_services = F.filter(
        "api_performance", lambda service: service["status"] == HEALTHY
    )
    service_summary = records.filter(F.col("record") == HEAD).select(
        F.size("api_performance").cast("long").alias("total_apis"),
        F.size(healthy_services).cast("long").alias("healthy_apis"),
        F.size("alerts").cast("long").alias("active_alerts"),
        F.col("alerts.api_name").alias("alert_apis"),
    )
    return merge_summaries(country_summary, service_summary)


def export_dashboard(
    calls: DataFrame, output_dir: str, as_of: datetime | None
) -> DataFrame:
    """Refresh the snapshot and health history from the call log and overwrite the JSON `dashboard`.

    Returns the `daily_report`, computed from the exported data so the two stay consistent.
    """
    spark = calls.sparkSession
    history = HealthHistory(spark, output_dir)

    def refresh_history() -> None:
        history.rebuild(calls)
        history.expire(as_of)

    refresh_tasks = [lambda: refresh_snapshot(calls, output_dir), refresh_history]
    countries, _ = run_concurrently(spark, refresh_tasks)
    records = dashboard_records(
        countries, history.performance.read(), history.alerts.read(), as_of
    )
    return daily_report(
        StoredTable(spark, f"{output_dir}/dashboard", "json").replace(records)
    )
