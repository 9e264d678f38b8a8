"""Taxi reports on the `taxi_trips` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.parsing import parse_time
from tallymill.operators.quantiles import approximate_quantiles
from tallymill.plans import tuning
from tallymill.plans.scratch import new_scratch_dir
from tallymill.quality.report import publish_profile
from tallymill.sources.tables import read_table
from tallymill.taxi import demand, fares, places
from tallymill.taxi.trips import clean_trips

MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)


def _read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def _read_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(_read_raw_trips(spark, data_dir))


def taxi_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null count, distinct count, summary statistics and range."""
    output_dir = new_scratch_dir(spark, "taxi-profile")
    categorical_cols = ["payment_type", "passenger_count"]
    return publish_profile(
        _read_raw_trips(spark, data_dir), output_dir, categorical_cols
    ).drop("data_type")


def taxi_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and the 95th percentile of the raw measures (relative rank error 0.001)."""
    return approximate_quantiles(
        _read_raw_trips(spark, data_dir), MEASURES, [25, 50, 75, 95], 0.001
    )


def taxi_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned trip counts, distances, fares and tips by hour of day."""
    return demand.by_hour(_read_clean_trips(spark, data_dir))


def taxi_weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned trip counts, distances and total amounts by day of week."""
    return demand.aggregate_by_weekday(_read_clean_trips(spark, data_dir))


def taxi_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned trip counts, durations and fares by distance band."""
    return demand.aggregate_by_distance_band(_read_clean_trips(spark, data_dir))


def taxi_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by raw trip count and report their revenue."""
    return demand.rank_peak_hours(_read_raw_trips(spark, data_dir))


def taxi_pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city's top 20 pickup locations by cleaned trip count."""
    return places.find_pickup_hotspots(_read_clean_trips(spark, data_dir))


def taxi_airport_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned trips that start or end at JFK or LGA, by airport."""
    return places.aggregate_airport_trips(_read_clean_trips(spark, data_dir))


def taxi_grid_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue for each pickup grid cell with at least 100 raw trips."""
    return places.aggregate_revenue_by_grid_cell(_read_raw_trips(spark, data_dir))


def taxi_running_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cleaned trip's rolling average fare and fare rank within its pickup hour."""
    return fares.compute_rolling_fare_stats(_read_clean_trips(spark, data_dir))


def taxi_tips_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tip-to-fare ratios across payment types."""
    return fares.aggregate_tips_by_payment_type(_read_raw_trips(spark, data_dir))


def taxi_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data skew across 32 partitions for four candidate partition keys."""
    pickup_time = parse_time("tpep_pickup_datetime")
    candidate_keys = {
        "payment_type": ["payment_type"],
        "pickup_hour": [F.hour(pickup_time)],
        "pickup_day": [pickup_time.cast("date")],
        "pickup_place": ["pickup_longitude", "pickup_latitude"],
    }
    return tuning.partition_balance(
        _read_raw_trips(spark, data_dir), candidate_keys, partitions=32
    )


def taxi_layout_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the hourly report when run from raw files and from cached cleaned trips."""
    parallelism = spark.sparkContext.defaultParallelism
    trips = _read_clean_trips(spark, data_dir)
    input_df = trips.select(
        "pickup_hour", "trip_distance", "total_amount", "tip_percentage"
    )
    return tuning.benchmark_partitioning(
        input_df, demand.by_hour, [parallelism, 4 * parallelism]
    )
