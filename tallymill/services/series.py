"""Per-country metrics from overlapping responses, deduplicated to the latest revision."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.jsonvalues import json_integer, json_number, json_text
from tallymill.functions.parsing import parse_date, cast_if_matches
from tallymill.operators.reshape import with_columns_evaluated_once
from tallymill.plans.scratch import materialize
from tallymill.services.responses import (
    filter_successful_calls,
    first_value,
    call_ordered_struct,
    with_document,
    with_record,
)

CASE_METRICS = ("cases", "deaths", "recovered")
WORLD = "all"

_TIMELINE_SCHEMA = ", ".join(f"{metric} map<string,variant>" for metric in CASE_METRICS)
_GDP_SCHEMA = "array<struct<date: variant, value: variant>>"


def build_case_history(calls: DataFrame) -> DataFrame:
    """Return one row per country and day, with all metrics from the latest call reporting that day.

    `active` is confirmed minus deaths and recovered, floored at 0, or null if any is missing.
    """
    timeline = F.try_variant_get(first_value(), "$.timeline", _TIMELINE_SCHEMA)
    day = F.col("day")
    report = call_ordered_struct(
        json_integer("confirmed").alias("confirmed"),
        json_integer(F.col("timeline.deaths")[day]).alias("deaths"),
        json_integer(F.col("timeline.recovered")[day]).alias("recovered"),
    )
    active_cases = F.try_subtract(F.try_subtract("confirmed", "deaths"), "recovered")
    return (
        with_columns_evaluated_once(
            with_document(filter_successful_calls(calls, "history")),
            {"timeline": timeline},
        )
        .select("*", F.explode("timeline.cases").alias("day", "confirmed"))
        .groupBy(F.col("subject").alias("country"), day)
        .agg(F.max(report).alias("latest"))
        .select("country", parse_date(day).alias("report_date"), "latest.*")
        .drop("called_at", "call_id")
        .filter(F.col("report_date").isNotNull())
        .withColumn("active", F.when(active_cases < 0, 0).otherwise(active_cases))
    )


def build_gdp_series(calls: DataFrame) -> DataFrame:
    """Return GDP per country and year from responses of the form `[metadata, rows]`.

    Keeps the latest report for each year, even if its value is null. Duplicates within a response
    resolve to the last entry.
    """
    reports = F.try_variant_get("document", "$[1]", _GDP_SCHEMA)
    return (
        with_document(filter_successful_calls(calls, "gdp"))
        .select("*", F.posexplode(reports).alias("place", "report"))
        .withColumn(
            "gdp_year", cast_if_matches(json_text("report.date"), "[0-9]{4}", "int")
        )
        .groupBy(F.col("subject").alias("country"), "gdp_year")
        .agg(
            F.max(
                call_ordered_struct("place", json_number("report.value").alias("gdp"))
            ).alias("latest")
        )
        .filter(F.col("gdp_year").isNotNull())
        .select(
            "country",
            "gdp_year",
            "latest.gdp",
            F.col("latest.called_at").alias("fetched_at"),
        )
    )


def case_rates(calls: DataFrame) -> DataFrame:
    """Return each country's latest counts, death and recovery rates, and peak case count.

    Each metric uses its latest non-null value. `is_top_five` flags the five highest peaks, with
    ties broken by country name in ascending order.
    """
    current_responses = with_record(
        filter_successful_calls(calls, "current").filter(F.col("subject") != WORLD)
    )
    metric_columns = {
        name: json_integer("record", f"$.{name}") for name in CASE_METRICS
    }
    latest_metrics = [
        F.max(F.when(F.isnotnull(name), call_ordered_struct(name)))[name].alias(name)
        for name in metric_columns
    ]
    countries = (
        with_columns_evaluated_once(current_responses, metric_columns)
        .filter(F.col("cases").isNotNull())
        .groupBy(F.col("subject").alias("country"))
        .agg(*latest_metrics, F.max("cases").alias("peak_cases"))
    )
    countries = materialize(countries, "case-rates")
    top_countries = countries.orderBy(F.desc("peak_cases"), "country").limit(5)
    top_five = top_countries.agg(F.collect_list("country")).scalar()
    return countries.select(
        "country",
        *CASE_METRICS,
        (F.try_divide("deaths", "cases") * 100).alias("death_rate"),
        (F.try_divide("recovered", "cases") * 100).alias("recovery_rate"),
        "peak_cases",
        F.array_contains(top_five, F.col("country")).alias("is_top_five"),
    )
