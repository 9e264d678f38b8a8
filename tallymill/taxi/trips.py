"""Filter out invalid trips and derive the features used by the taxi reports."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import seconds_between
from tallymill.functions.labels import map_code_to_name
from tallymill.functions.parsing import parse_time
from tallymill.operators.reshape import nullify_non_finite, with_columns_evaluated_once
from tallymill.plans.runlog import Metrics, LoggedRun
from tallymill.sources.formats import CsvPath, read_csv_with_header
from tallymill.sources.schemas import TABLE_SCHEMAS
from tallymill.sources.stored import StoredTable

PAYMENT_METHODS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}
CLEAN_TRIPS_VIEW = "clean_taxi_trips"


def _strictly_between(column: str, low: float, high: float) -> Column:
    return (F.col(column) > low) & (F.col(column) < high)


def clean_trips(raw_trips: DataFrame) -> DataFrame:
    """Return valid trips with parsed timestamps and time, tip, fare and payment features.

    Rows with a null in any validated column are dropped. Filters on raw numeric columns run first
    to allow predicate pushdown and avoid parsing timestamps for rows that would be dropped anyway.
    """
    filtered_trips = raw_trips.filter(
        _strictly_between("trip_distance", 0, 50)
        & _strictly_between("fare_amount", 0, 200)
        & _strictly_between("total_amount", 0, 300)
        & F.col("passenger_count").between(1, 6)
    )
    timestamps = {
        name: parse_time(f"tpep_{name}")
        for name in ("pickup_datetime", "dropoff_datetime")
    }
    pickup_time = F.col("pickup_datetime")
    features = {
        "pickup_hour": F.hour(pickup_time),
        "pickup_day_of_week": F.dayofweek(pickup_time),
        "trip_duration_minutes": seconds_between(pickup_time, "dropoff_datetime").cast(
            "double"
        )
        / 60,
        "tip_percentage": F.try_divide("tip_amount", "fare_amount") * 100,
        "fare_per_mile": F.try_divide("fare_amount", "trip_distance"),
        "payment_method": map_code_to_name("payment_type", PAYMENT_METHODS),
    }
    return (
        with_columns_evaluated_once(nullify_non_finite(filtered_trips), timestamps)
        .withColumns(features)
        .filter(
            _strictly_between("trip_duration_minutes", 1, 120)
            & (F.col("fare_per_mile") < 50)
        )
        .drop(*[f"tpep_{name}" for name in timestamps])
    )


def run_trip_preparation(
    spark: SparkSession,
    trips_path: CsvPath,
    output_dir: str,
    run_id: str | None = None,
    **csv_options: str,
) -> DataFrame:
    """Clean trips from CSV, overwrite `clean_trips`, register it as a temp view and return it.

    The CSV must have a header row; `csv_options` are passed to the reader. The run log records the
    number of rows read, removed and written.
    """
    table = StoredTable(spark, f"{output_dir}/clean_trips")

    def prepare() -> Metrics:
        raw_trips = read_csv_with_header(
            spark, trips_path, TABLE_SCHEMAS["taxi_trips"], **csv_options
        )
        observation = Observation()
        output_count = table.replace(
            clean_trips(raw_trips.observe(observation, F.count("*").alias("rows")))
        ).count()
        input_count = observation.get["rows"]
        return {
            "records": output_count,
            "read": input_count,
            "removed": input_count - output_count,
        }

    with LoggedRun(spark, output_dir, run_id) as run:
        run.records = run.stage("prepare", prepare)["records"]
    trips = table.read()
    trips.createOrReplaceTempView(CLEAN_TRIPS_VIEW)
    return trips
