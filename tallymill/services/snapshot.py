"""Merge responses from three services into a current snapshot with one row per country."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.jsonvalues import json_integer
from tallymill.functions.labels import matching_labels
from tallymill.functions.numbers import or_zero, percent
from tallymill.plans.runlog import LoggedRun
from tallymill.services.responses import call_ordered_struct, with_record
from tallymill.services.series import CASE_METRICS, WORLD
from tallymill.sources.stored import StoredTable

Aliases = Mapping[str, Sequence[str]]

ENDPOINT_METRICS = {"current": CASE_METRICS, "profile": ("population",), "gdp": ()}
"""Source endpoints for the snapshot, mapped to the metrics extracted from each."""

WORLD_SUBJECTS = {"current": WORLD, "gdp": "WLD"}
PROFILE_ALIASES: Aliases = {
    "UVR": ("United Veloria", "Veloria"),
    "NKT": ("North Ketland",),
}
"""Alternative country names the profile service may use, in priority order."""


def latest_responses(
    calls: DataFrame, previous_responses: DataFrame | None = None
) -> DataFrame:
    """Return the latest valid `response`, or null, for each requested endpoint and subject.

    `previous_responses` is this function's output for earlier batches. Merging is by call time,
    so calls may arrive in any number of batches, out of order or duplicated.
    """
    snapshot_calls = calls.filter(
        F.col("endpoint").isin(*ENDPOINT_METRICS) & F.col("subject").isNotNull()
    )
    metric_names = [name for metrics in ENDPOINT_METRICS.values() for name in metrics]
    metrics = call_ordered_struct(
        *[json_integer("record", f"$.{name}").alias(name) for name in metric_names]
    )
    response = F.when(F.col("record").isNotNull(), metrics)
    responses = with_record(snapshot_calls).select(
        "endpoint", "subject", response.alias("response")
    )
    if previous_responses is not None:
        responses = responses.unionByName(previous_responses)
    return responses.groupBy("endpoint", "subject").agg(
        F.max("response").alias("response")
    )


def country_snapshot(
    responses: DataFrame, aliases: Aliases = PROFILE_ALIASES
) -> DataFrame:
    """Pivot `latest_responses` to one row per country for which case data was requested.

    If a service has no data for a country, cases and GDP fall back to the global response, and
    the profile falls back to the first alias with a response. Missing metrics default to 0.
    """
    endpoint = F.col("endpoint")
    subject = F.col("subject")
    response = F.col("response")
    country_responses = (
        responses.groupBy(subject.alias("country"))
        .agg(
            F.bool_or((endpoint == "current") & (subject != WORLD)).alias("is_tracked"),
            *[
                F.max(F.when(endpoint == name, response)).alias(f"own_{name}")
                for name in ENDPOINT_METRICS
            ],
        )
        .filter("is_tracked")
        .withColumn("spare", _fallback_response_map(responses, aliases))
    )
    resolved_columns = {
        name: F.coalesce(f"own_{name}", *_fallback_candidates(name, aliases))
        for name in ENDPOINT_METRICS
    }
    resolved_responses = country_responses.withColumns(resolved_columns)
    sources = matching_labels({name: F.isnotnull(name) for name in ENDPOINT_METRICS})
    fallback_flags = {
        name: F.isnotnull(name) & F.isnull(f"own_{name}") for name in ENDPOINT_METRICS
    }
    return resolved_responses.select(
        "country",
        *[
            or_zero(f"{name}.{metric}").alias(metric)
            for name in ENDPOINT_METRICS
            for metric in ENDPOINT_METRICS[name]
        ],
        sources.alias("data_sources"),
        matching_labels(fallback_flags).alias("fallbacks_used"),
        (F.size(sources) / len(ENDPOINT_METRICS)).alias("data_quality_score"),
        F.greatest(*[f"{name}.called_at" for name in ENDPOINT_METRICS]).alias(
            "last_updated"
        ),
    )


def _fallback_response_map(responses: DataFrame, aliases: Aliases) -> Column:
    """Return a small lookup map of fallback responses, keyed by `endpoint/subject`."""
    fallback_subjects = [
        *WORLD_SUBJECTS.values(),
        *chain.from_iterable(aliases.values()),
    ]
    entry = F.struct(F.concat_ws("/", "endpoint", "subject"), "response")
    fallback_responses = responses.filter(F.col("subject").isin(fallback_subjects))
    return fallback_responses.agg(F.map_from_entries(F.collect_list(entry))).scalar()


def _fallback_candidates(endpoint: str, aliases: Aliases) -> list[Column]:
    """Look up each country's fallback responses in the `spare` map column, in priority order."""
    fallback_map = F.col("spare")
    if endpoint in WORLD_SUBJECTS:
        return [fallback_map[f"{endpoint}/{WORLD_SUBJECTS[endpoint]}"]]
    return [
        F.when(F.col("country") == country, fallback_map[f"{endpoint}/{alias}"])
        for country, country_aliases in aliases.items()
        for alias in country_aliases
    ]


def build_integration_report(snapshot: DataFrame) -> DataFrame:
    """Summarize source coverage and fallback usage across all countries in one row."""
    source_count = or_zero(F.sum(F.size("data_sources")))
    return snapshot.agg(
        F.count("*").alias("countries"),
        F.count_if(F.size("data_sources") == len(ENDPOINT_METRICS)).alias(
            "complete_countries"
        ),
        source_count.alias("sources_answered"),
        or_zero(F.sum(F.size("fallbacks_used"))).alias("fallbacks_used"),
        percent(source_count, F.count("*") * len(ENDPOINT_METRICS)).alias(
            "integration_percent"
        ),
    )


def refresh_snapshot(
    calls: DataFrame, output_dir: str, aliases: Aliases = PROFILE_ALIASES
) -> DataFrame:
    """Upsert new calls into the stored `country_snapshot` and return it, one row per country.

    Calls are merged by key into the `latest_responses` table to avoid rereading earlier batches.
    The snapshot is then fully recomputed, since a new fallback response can affect any country.
    The result of `build_integration_report` is recorded in the run log.
    """
    spark = calls.sparkSession
    responses_table = StoredTable(spark, f"{output_dir}/latest_responses")
    snapshot_table = StoredTable(spark, f"{output_dir}/country_snapshot")
    with LoggedRun(spark, output_dir) as run:
        responses = responses_table.replace(
            latest_responses(calls, responses_table.read_if_present())
        )
        snapshot = snapshot_table.replace(country_snapshot(responses, aliases))
        report = run.stage(
            "report", lambda: build_integration_report(snapshot).first().asDict()
        )
        run.records = report["countries"]
    return snapshot
