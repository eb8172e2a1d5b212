"""Pickup clusters against SQL, and what a forecast must keep to."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabmeter.operators.planning import forecast_error, forecast_pickups, hourly_pickups
from cabmeter.plans import demand_reports as dr
from cabmeter.schemas import STORED_TRIP_SCHEMA
from cabmeter.sources.tables import read_trips
from tests.sql_check import assert_matches_sql

DAY = 24 * 3600 * 1_000_000


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_hotspots_match_sql(spark, data_root, folder):
    found = dr.find_pickup_hotspots(spark, f"{data_root}/{folder}")
    assert found.count() > 1
    assert_matches_sql(found, f"{data_root}/{folder}", dr.FIND_PICKUP_HOTSPOTS_SQL, close=True)


def test_forecast_is_about_as_good_as_the_mean(spark, mid_dir):
    trips, boroughs = read_trips(spark, f"{mid_dir}/taxi_rides.parquet"), spark.read.parquet(f"{mid_dir}/borough_bounds.parquet")
    newest = trips.agg(F.max(F.unix_micros("created_at"))).first()[0]
    start = (newest // DAY + 1 - 7) * DAY
    flat = hourly_pickups(trips.where(F.unix_micros("created_at") < start), start - 14 * DAY, 14).groupBy("borough").agg((F.sum("trips") / (14 * 24)).alias("mean"))
    hours = forecast_pickups(trips, boroughs, start).join(flat, "borough").join(
        hourly_pickups(trips, start, 7).withColumn("hour_start", F.timestamp_micros("hour")), ["borough", "hour_start"], "left"
    )
    assert hours.count() == 3 * 168
    of_mean = hours.agg(F.avg(F.abs(F.col("mean") - F.coalesce("trips", F.lit(0))))).first()[0]
    assert forecast_error(trips, boroughs, start) <= 1.1 * of_mean


def test_forecast_of_one_busy_hour_and_of_nothing(spark, small_dir):
    start = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)

    def trip(number, days):
        at = start - dt.timedelta(days=days) + dt.timedelta(hours=9, minutes=5)
        known = {"pickup_datetime": at, "created_at": at, "pickup_borough": "Queens", "trip_status": "completed", "trip_id": number}
        return tuple(known.get(name) for name in STORED_TRIP_SCHEMA.fieldNames())

    trips = spark.createDataFrame([trip(i, 1 + i % 3) for i in range(9)] + [trip(1, 2), trip(99, 0)], STORED_TRIP_SCHEMA)
    boroughs = spark.createDataFrame([("Queens",), ("Brooklyn",)], "borough string")
    found = forecast_pickups(trips, boroughs, int(start.timestamp() * 1_000_000))
    rows = found.select("borough", (F.unix_micros("hour_start") / 3.6e9 % 24).cast("int").alias("hour"), "expected_trips").collect()
    assert len(rows) == 2 * 168 and {row.expected_trips for row in rows if row.borough == "Brooklyn"} == {0.0}
    best = max(row.expected_trips for row in rows)
    assert {row.hour for row in rows if row.expected_trips == best} == {9} and min(row.expected_trips for row in rows if row.borough == "Queens") > 0


@pytest.mark.parametrize("start", [None, dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)])
def test_forecast_job(spark, odd_dir, start):
    found = dr.forecast_ride_demand(spark, odd_dir, start)
    assert found.count() == 3 * 168 and found.where("expected_trips is null or expected_trips < 0").count() == 0
    newest = read_trips(spark, f"{odd_dir}/taxi_rides.parquet").agg(F.max(F.unix_micros("created_at"))).first()[0]
    expected = (newest // DAY + 1) * DAY if start is None else int(start.timestamp()) * 1_000_000
    assert found.agg(F.min(F.unix_micros("hour_start"))).first()[0] == expected
