"""JDBC round trips through an in-memory embedded Derby database, which runs
inside the Spark JVM (no server)."""

import uuid

import pytest

from cabmeter.operators.route_summary import summarize_routes
from cabmeter.schemas import STORED_TRIP_COLUMNS
from cabmeter.sources.tables import read_jdbc_table, read_trips, read_trips_jdbc, write_jdbc_snapshot

DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


@pytest.fixture()
def derby():
    url = f"jdbc:derby:memory:cabmeter{uuid.uuid4().hex[:8]};create=true"
    return url, {"driver": DRIVER}


def test_trip_table_reads_back_in_parallel_ranges(spark, small_dir, derby):
    url, props = derby
    trips = read_trips(spark, f"{small_dir}/taxi_rides.parquet")
    trips.write.jdbc(url, "TRIPS", mode="overwrite", properties=props)
    back = read_trips_jdbc(spark, url, "TRIPS", props, num_partitions=4)
    assert back.columns == STORED_TRIP_COLUMNS
    assert back.rdd.getNumPartitions() == 4
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0


def test_summary_snapshot_replaces_rows(spark, small_dir, derby):
    url, props = derby
    trips = read_trips(spark, f"{small_dir}/taxi_rides.parquet")
    summary = summarize_routes(trips)
    write_jdbc_snapshot(summary, url, "ROUTE_SUMMARY", props)
    write_jdbc_snapshot(summary, url, "ROUTE_SUMMARY", props)
    back = read_jdbc_table(spark, url, "ROUTE_SUMMARY", props, summary.schema)
    assert back.count() == summary.count()
    assert back.exceptAll(summary).count() == 0


def test_write_summary_publishes_to_database(spark, small_dir, derby):
    from cabmeter.plans.storage_jobs import write_summary

    url, props = derby
    stored = write_summary(spark, small_dir, jdbc_target=(url, "PUBLISHED", props))
    back = read_jdbc_table(spark, url, "PUBLISHED", props, stored.schema)
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
