"""Demand reports against their SQL, and the time sweep against brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cabmeter.operators.timeline import fleet_demand, with_running_totals
from cabmeter.plans import demand_reports as dr
from cabmeter.schemas import STORED_TRIP_SCHEMA
from tests.sql_check import assert_matches_sql

CASES = [
    (dr.fleet_demand, dr.FLEET_DEMAND_SQL, False),
    (dr.quote_ride_requests, dr.QUOTE_RIDE_REQUESTS_SQL, True),
    (dr.zone_pair_demand, dr.ZONE_PAIR_DEMAND_SQL, False),
    (dr.company_fare_statement, dr.COMPANY_FARE_STATEMENT_SQL, True),
    (dr.reconcile_route_summary, dr.RECONCILE_ROUTE_SUMMARY_SQL, False),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql,close", CASES, ids=[case[0].__name__ for case in CASES])
def test_matches_sql(spark, data_root, folder, query, sql, close):
    tables = f"{data_root}/{folder}"
    assert_matches_sql(query(spark, tables), tables, sql, close)


def test_running_totals_over_minutes_hours_and_null_keys(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["a", "b", None]), draw.randrange(-(10**10), 3 * 10**10, 10**7), i, draw.choice([1, 5, -2, None])) for i in range(500)]
    rows += [("a", 0, 1000 + i, 1) for i in range(5)]
    found = with_running_totals(spark.createDataFrame(rows, "key string, at long, id long, n long"), ["key"], ["n"], ["id"])
    expected = [(k, at, i, sum(x[3] or 0 for x in rows if x[0] == k and (x[1], x[2]) <= (at, i))) for k, at, i, _ in rows]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_fleet_demand_of_hand_made_trips(spark):
    day = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def trip(number, start, end, borough="Queens", status="completed"):
        times = {"pickup_datetime": day + dt.timedelta(minutes=start), "dropoff_datetime": day + dt.timedelta(minutes=end)}
        known = times | {"pickup_borough": borough, "trip_status": status, "passenger_count": number, "trip_id": number}
        return tuple(known.get(name) for name in STORED_TRIP_SCHEMA.fieldNames())

    rows = [
        trip(1, 30, 270), trip(1, 30, 270),  # from 00:30 to 04:30, stored twice
        trip(2, 50, 60), trip(3, 60, 70),  # one ends as the other begins, on the hour
        trip(4, 60, 60), trip(5, 90, 80), trip(6, 30, 40, status="cancelled"), trip(7, 0, 60, borough=None),
    ]
    found = fleet_demand(spark.createDataFrame(rows, STORED_TRIP_SCHEMA)).select("pickup_borough", (F.unix_micros("hour_start") / 3.6e9 % 24).alias("hour"), "peak_trips", F.round("trip_hours", 6))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("Queens", 0.0, 2, round(40 / 60, 6)), ("Queens", 1.0, 2, round(70 / 60, 6)), ("Queens", 2.0, 1, 1.0), ("Queens", 3.0, 1, 1.0), ("Queens", 4.0, 1, 0.5), (None, 0.0, 1, 1.0),
    ], key=repr)
