"""Parallel operators match native windows and joins, and split hot keys across partitions."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymill.operators import ordering, profile, skew
from tallymill.operators.chains import find_reachable_nodes
from tallymill.operators.keyed import first_per_key, upsert
from tallymill.operators.quantiles import exact_quantiles
from tallymill.operators.recent import with_rolling_sums
from tallymill.sources.tables import create_literal_df
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples

ROW_COUNT = 10_000


@pytest.fixture(scope="module")
def skewed(split_spark):
    """Return unordered rows, 70% of which have the key 'hot'. Some keys and values are null."""
    return split_spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        f"id * 7919 % {ROW_COUNT} AS id",
        "CASE WHEN id % 10 < 7 THEN 'hot' WHEN id % 97 > 5 THEN string(id % 97) END AS key",
        "nullif(id % 13, 4) AS value",
    )


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("within", [[], ["key"]])
def test_running_and_moving_columns_match_native_windows(skewed, within):
    def build_moving_columns(ordered_window):
        frame = ordered_window.rowsBetween(-40, 0)
        return {
            "recent": F.sum("value").over(frame),
            "before": F.lag("value").over(ordered_window),
        }

    running_aggs = {
        "total": ("sum", "value"),
        "least": ("min", "value"),
        "most": ("max", "value"),
    }
    actual = (
        ordering.order_rows(skewed, ["id"], within)
        .running(**running_aggs)
        .moving(40, build_moving_columns)
    )
    window = Window.partitionBy(*within).orderBy("id")
    expected_df = skewed.withColumns(
        {
            name: getattr(F, agg)(column).over(window)
            for name, (agg, column) in running_aggs.items()
        }
    ).withColumns(build_moving_columns(window))
    assert actual.count == ROW_COUNT
    assert collect_sorted_tuples(
        actual.rows, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


def test_tied_rows_are_numbered_consecutively_across_tasks(skewed):
    ordered_df = ordering.order_rows(skewed.select("key"), ["key"]).rows
    assert collect_sorted_tuples(ordered_df, ordering.POSITION) == [
        (i + 1,) for i in range(ROW_COUNT)
    ]
    assert (
        ordered_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < ROW_COUNT / 2
    )


def test_group_row_number_matches_native_window(skewed):
    actual_df = ordering.with_group_row_number(skewed, "number", ["key"], ["id"])
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        skewed.withColumn("number", row_number)
    )
    assert get_max_partition_size(actual_df) < ROW_COUNT / 2


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    hot_key_hash = skewed.select(F.xxhash64(F.lit("hot"))).first()[0]
    assert skew.find_hot_keys(skewed, ["key"]) == {hot_key_hash: 6}
    assert skew.find_hot_keys(skewed, ["id"]) == {}


@pytest.mark.parametrize(("how", "nulls_match"), [("left", False), ("inner", True)])
def test_skew_join_splits_hot_key_without_losing_rows(skewed, how, nulls_match):
    lookup_rows = [
        {"key": key, "name": f"name of {key}"} for key in ("hot", "7", None, "unused")
    ]
    lookup_df = create_literal_df(
        skewed.sparkSession, lookup_rows, "key string, name string"
    )
    joined_df = skew.skew_join(skewed, lookup_df, ["key"], how, nulls_match)
    name_by_key = {
        row["key"]: row["name"] for row in lookup_rows if nulls_match or row["key"]
    }
    rows = [row for row in skewed.collect() if how == "left" or row.key in name_by_key]
    assert_same_rows(
        joined_df.collect(), [(*row, name_by_key.get(row.key)) for row in rows]
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_max_partition_size(joined_df) < 0.7 * ROW_COUNT


def test_skew_join_broadcasts_only_small_lookup_tables(spark):
    df = spark.range(10).toDF("key")

    def get_join_plan(lookup_size):
        lookup_df = spark.range(lookup_size).selectExpr("id AS key", "id AS name")
        return get_physical_plan(skew.skew_join(df, lookup_df, ["key"]))

    assert "BroadcastHashJoin" in get_join_plan(100)
    assert "Broadcast" not in get_join_plan(10**9)


def test_rolling_sums_match_brute_force(split_spark):
    rng = random.Random(2)
    lookback = timedelta(minutes=10)
    minutes = [rng.choice([30, rng.randrange(90)]) for _ in range(400)]
    events = [
        {
            "id": n,
            "key": "ab"[n % 2],
            "at": datetime(2024, 3, 10, 1, 30) + minute * lookback / 10,
        }
        for n, minute in enumerate(minutes)
    ]
    df = create_literal_df(split_spark, events, "id int, key string, at timestamp_ntz")
    actual_df = with_rolling_sums(
        df, ["key"], "at", "id", lookback, {"total": F.col("id")}
    )

    def compute_expected_sum(current):
        preceding = [
            row
            for row in events
            if (row["at"], row["id"]) <= (current["at"], current["id"])
        ]
        in_window = [row for row in preceding if row["at"] > current["at"] - lookback]
        return sum(row["id"] for row in in_window if row["key"] == current["key"])

    assert collect_sorted_tuples(actual_df, "id", "total") == [
        (event["id"], compute_expected_sum(event)) for event in events
    ]


def test_exact_quantiles_match_numpy(skewed):
    probabilities = {"least": 0.0, "third": 1 / 3, "median": 0.5, "most": 1.0}
    groups = skewed.groupBy("key").agg(F.collect_list("id")).collect()
    expected = [
        (key, *np.quantile(ids, list(probabilities.values())).tolist())
        for key, ids in groups
    ]
    assert_same_rows(
        exact_quantiles(skewed, ["key"], "id", probabilities).collect(), expected
    )


def test_find_reachable_nodes_traverses_only_from_start_nodes(split_spark):
    edges_df = split_spark.range(100).selectExpr(
        "id AS node", "if(id < 97, id + 3, NULL) AS target", "id IN (0, 91) AS start"
    )
    assert collect_sorted_tuples(find_reachable_nodes(edges_df)) == [
        (node,) for node in sorted([*range(0, 100, 3), 91, 94, 97])
    ]


def test_first_per_key_preserves_nulls_in_first_row(spark):
    rows = [{"key": "a", "n": 2, "value": "later"}, {"key": "a", "n": 1}]
    df = create_literal_df(spark, rows, "key string, n int, value string")
    assert collect_sorted_tuples(first_per_key(df, ["key"], "n")) == [("a", 1, None)]


def test_upsert_overwrites_with_null_except_in_preserved_columns(spark):
    schema = "key string, value int, since int"
    target_df = create_literal_df(
        spark, [{"key": key, "value": 1, "since": 1} for key in "ab"], schema
    )
    source_df = create_literal_df(
        spark, [{"key": key, "since": 2} for key in "bc"], schema
    )
    merged_df = upsert(target_df, source_df, "key", keep=["since"])
    assert collect_sorted_tuples(merged_df) == [
        ("a", 1, 1),
        ("b", None, 1),
        ("c", None, 2),
    ]


def test_histogram_expands_range_for_constant_column(spark):
    histogram_df = profile.integer_histogram(
        spark.range(3).selectExpr("7 AS x"), "x", bins=2
    )
    assert collect_sorted_tuples(histogram_df) == [
        (1, 6.5, 7.0, 0, 0.0),
        (2, 7.0, 7.5, 3, 100.0),
    ]


def test_column_profile_distinguishes_longs_beyond_double_precision(spark):
    stats = profile.column_profile(spark.range(2**60, 2**60 + 3)).first()
    assert (stats.distinct_count, stats.min_text) == (3, None)
