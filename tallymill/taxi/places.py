"""Trip location metrics. `trips` is the cleaned trip data; `raw_trips` is the unfiltered input."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import any_of, record
from tallymill.functions.numbers import finite_or_null


class BoundingBox(NamedTuple):
    """A longitude/latitude bounding box with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    def holds(self, endpoint: str) -> Column:
        """Return whether the trip's `pickup` or `dropoff` location is inside the box."""
        longitude = F.col(f"{endpoint}_longitude")
        latitude = F.col(f"{endpoint}_latitude")
        return longitude.between(self.west, self.east) & latitude.between(
            self.south, self.north
        )


CITY_BOUNDS = BoundingBox(-74.05, -73.75, 40.65, 40.85)
AIRPORT_BOUNDS = {
    "JFK Airport": BoundingBox(-73.79, -73.76, 40.64, 40.66),
    "LGA Airport": BoundingBox(-73.89, -73.85, 40.76, 40.78),
}


def find_pickup_hotspots(
    trips: DataFrame,
    bounds: BoundingBox = CITY_BOUNDS,
    min_trips: int = 100,
    top_n: int = 20,
) -> DataFrame:
    """Return the busiest pickup locations within `bounds`, rounding coordinates to 0.001 degrees."""
    return (
        trips.filter(bounds.holds("pickup"))
        .groupBy(
            F.col("pickup_longitude").cast("decimal(6,3)").alias("pickup_lon"),
            F.col("pickup_latitude").cast("decimal(6,3)").alias("pickup_lat"),
        )
        .agg(
            F.count("*").alias("pickup_count"),
            F.avg("trip_distance").alias("avg_trip_distance"),
            F.avg("total_amount").alias("avg_fare"),
        )
        .filter(F.col("pickup_count") >= min_trips)
        .orderBy(F.desc("pickup_count"), "pickup_lon", "pickup_lat")
        .limit(top_n)
    )


def aggregate_airport_trips(
    trips: DataFrame, airports: Mapping[str, BoundingBox] = AIRPORT_BOUNDS
) -> DataFrame:
    """Aggregate trips that start or end at each airport, including airports with no trips."""
    airport_filters = {
        name: box.holds("pickup") | box.holds("dropoff")
        for name, box in airports.items()
    }
    summaries = [
        record(
            airport=F.lit(name),
            trip_count=F.count_if(is_airport_trip),
            avg_distance=F.avg(F.when(is_airport_trip, F.col("trip_distance"))),
            avg_fare=F.avg(F.when(is_airport_trip, F.col("total_amount"))),
            avg_duration=F.avg(F.when(is_airport_trip, F.col("trip_duration_minutes"))),
        )
        for name, is_airport_trip in airport_filters.items()
    ]
    airport_trips = trips.filter(any_of(airport_filters.values()))
    return airport_trips.agg(F.array(*summaries).alias("airports")).select(
        F.inline("airports")
    )


def aggregate_revenue_by_grid_cell(
    raw_trips: DataFrame, min_trips: int = 100
) -> DataFrame:
    """Aggregate revenue by 0.01-degree pickup grid cell, with cell IDs such as `4075_-7399`.

    Trips with a missing coordinate are grouped under a null cell ID.
    """
    lat_index, lon_index = (
        F.floor(finite_or_null(name) * 100)
        for name in ("pickup_latitude", "pickup_longitude")
    )
    return (
        raw_trips.groupBy(
            F.concat(lat_index, F.lit("_"), lon_index).alias("location_grid")
        )
        .agg(
            F.count("*").alias("trip_count"),
            F.sum(finite_or_null("total_amount")).alias("total_revenue"),
            F.avg(finite_or_null("trip_distance")).alias("avg_distance"),
        )
        .filter(F.col("trip_count") >= min_trips)
    )
