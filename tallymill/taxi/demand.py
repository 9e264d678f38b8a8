"""Taxi demand by pickup time and trip distance.

`trips` holds cleaned trips; `raw_trips` holds all recorded trips. Average fare is the mean
total amount, including tips and tolls.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.labels import map_code_to_name, label_by_upper_bound
from tallymill.functions.numbers import finite_or_null
from tallymill.functions.parsing import parse_time
from tallymill.operators.reshape import with_columns_evaluated_once

DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
DISTANCE_BANDS = {"Short (≤1 mi)": 1, "Medium (1-5 mi)": 5, "Long (5-10 mi)": 10}
LONGEST_BAND = "Very Long (>10 mi)"


def by_hour(trips: DataFrame) -> DataFrame:
    """Compute trip count and average distance, fare and tip percentage per pickup hour."""
    return trips.groupBy("pickup_hour").agg(
        F.count("*").alias("trip_count"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("total_amount").alias("avg_fare"),
        F.avg("tip_percentage").alias("avg_tip_pct"),
    )


def aggregate_by_weekday(trips: DataFrame) -> DataFrame:
    """Compute trip count and average distance and fare per pickup weekday (Sunday=1, Saturday=7)."""
    return trips.groupBy("pickup_day_of_week").agg(
        map_code_to_name(
            "pickup_day_of_week", dict(enumerate(DAY_NAMES, start=1))
        ).alias("day_name"),
        F.count("*").alias("trip_count"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("total_amount").alias("avg_total"),
    )


def aggregate_by_distance_band(trips: DataFrame) -> DataFrame:
    """Compute trip count and average duration and fare per distance band (upper bound inclusive)."""
    band = label_by_upper_bound("trip_distance", DISTANCE_BANDS, LONGEST_BAND)
    return trips.groupBy(band.alias("distance_category")).agg(
        F.count("*").alias("trip_count"),
        F.avg("trip_duration_minutes").alias("avg_duration_min"),
        F.avg("total_amount").alias("avg_fare"),
    )


def rank_peak_hours(raw_trips: DataFrame) -> DataFrame:
    """Rank hours of the day by trip count, breaking ties by the earlier hour.

    All trips with a parseable pickup time are counted.
    """
    rank_window = Window.orderBy(F.desc("trip_count"), "pickup_hour")
    return (
        with_columns_evaluated_once(
            raw_trips, {"pickup_hour": F.hour(parse_time("tpep_pickup_datetime"))}
        )
        .filter(F.col("pickup_hour").isNotNull())
        .groupBy("pickup_hour")
        .agg(
            F.count("*").alias("trip_count"),
            F.avg(finite_or_null("total_amount")).alias("avg_fare"),
            F.sum(finite_or_null("total_amount")).alias("total_revenue"),
        )
        .withColumn("peak_rank", F.row_number().over(rank_window))
    )
