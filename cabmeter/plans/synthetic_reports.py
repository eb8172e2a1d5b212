"""Synthetic trip draws keyed by the ids of ``ride_requests``.

Each report draws for every request id with seed 42 by default; the same
seed and ids give the same rows on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.operators import synthetic as S
from cabmeter.sources.tables import read_requests, table_path


def _ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_requests(spark, table_path(tables_dir, "ride_requests")).select("request_id", "requested_at")


def _lookup(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _geography(spark: SparkSession, tables_dir: str) -> S.Geography:
    return S.Geography(_lookup(spark, tables_dir, "hotspots"), _lookup(spark, tables_dir, "borough_bounds"))


def _located(spark: SparkSession, tables_dir: str, geography: S.Geography, seed: int) -> DataFrame:
    """A location of the given places per request id."""
    drawn = geography.pickup(_ids(spark, tables_dir), F.col("request_id"), seed)
    return drawn.select("request_id", *[F.col(f"pickup_{c}").alias(c) for c in ("latitude", "longitude", "borough", "zone")])


def hotspot_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotspots with each one's probability among hotspot pickups."""
    hotspots = spark.read.parquet(table_path(tables_dir, "hotspots"))
    total = F.sum("weight").over(Window.partitionBy())
    return hotspots.select(
        "zone", "borough", "latitude", "longitude", "weight", (F.col("weight") / total).alias("probability")
    )


HOTSPOT_LOOKUP_SQL = (
    "SELECT zone, borough, latitude, longitude, weight, weight / sum(weight) OVER () AS probability FROM hotspots"
)


def sample_hotspots(spark: SparkSession, tables_dir: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """A weighted, jittered hotspot location per request id."""
    return _located(spark, tables_dir, S.Geography(hotspots=_lookup(spark, tables_dir, "hotspots")), seed)


def sample_street_points(spark: SparkSession, tables_dir: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """A uniform point in an equally likely borough box per request id."""
    return _located(spark, tables_dir, S.Geography(bounds=_lookup(spark, tables_dir, "borough_bounds")), seed)


def sample_pickups(spark: SparkSession, tables_dir: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """A pickup per request id: hotspot with probability 0.6, else a street point."""
    drawn = _geography(spark, tables_dir).pickup(_ids(spark, tables_dir), F.col("request_id"), seed)
    return drawn.select("request_id", *[f"pickup_{c}" for c in ("latitude", "longitude", "borough", "zone")])


def sample_dropoffs(spark: SparkSession, tables_dir: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """A dropoff per request id: street point in the pickup borough with
    probability 0.7, else a fresh pickup-style draw."""
    key = F.col("request_id")
    drawn = _geography(spark, tables_dir).pickup_and_dropoff(_ids(spark, tables_dir), key, seed)
    return drawn.select(
        "request_id", "pickup_borough", "dropoff_latitude", "dropoff_longitude", "dropoff_borough", "dropoff_zone"
    )


def sample_attributes(spark: SparkSession, tables_dir: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Passengers, payment method, company and status per request id."""
    drawn = S.trip_attributes(_ids(spark, tables_dir), F.col("request_id"), seed)
    return drawn.select("request_id", "passenger_count", "payment_method", "taxi_company", "trip_status")


def generate_trips(spark: SparkSession, tables_dir: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """A full synthetic trip per request: trip_id is the request id and
    created_at the request time."""
    return S.generate_trips(_ids(spark, tables_dir), _geography(spark, tables_dir), seed)
