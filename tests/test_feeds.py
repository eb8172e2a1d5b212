"""Several feeds into one store, and who may write a summary state."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cabmeter.operators.synthetic import Geography
from cabmeter.plans import refresh
from cabmeter.plans.increment_reports import repair_summary_history
from cabmeter.session import new_work_dir
from cabmeter.sources.store import TripStore
from cabmeter.sources.tables import read_trips
from cabmeter.streaming.jobs import start_summary_stream, start_trip_stream


def test_two_request_feeds_fill_one_store(spark, small_dir):
    work = new_work_dir(spark, "test-feeds")
    requests = spark.read.parquet(f"{small_dir}/ride_requests.parquet")
    store = TripStore(spark, f"{work}/store")
    for part in (0, 1):
        requests.where(F.col("request_id") % 2 == part).write.parquet(f"{work}/requests-{part}")
        start_trip_stream(spark, f"{work}/requests-{part}", store, f"{work}/checkpoint-{part}", available_now=True).awaitTermination()
    assert store.read().count() == requests.count()


def test_a_summary_state_has_one_owner(spark, small_dir):
    work = new_work_dir(spark, "test-owner")
    path = f"{small_dir}/taxi_rides.parquet"
    job = refresh.IncrementalSummary(spark, f"{work}/state")
    start_summary_stream(spark, path, job, f"{work}/checkpoint", available_now=True).awaitTermination()
    before = job.published().agg(F.sum("total_trips")).first()[0]
    with pytest.raises(RuntimeError, match="belongs to stream"):
        job.run(read_trips(spark, path))
    with pytest.raises(RuntimeError, match="belongs to stream"):
        job.run(read_trips(spark, path), batch_id=7, feed="another")
    assert job.published().agg(F.sum("total_trips")).first()[0] == before


def test_overlapping_refresh_is_refused(spark, small_dir):
    store = refresh.summary_store(spark, new_work_dir(spark, "test-overlap"))
    rows = spark.read.parquet(f"{small_dir}/processed_rides.parquet").limit(3)
    store.commit(rows, base=-1)
    with pytest.raises(RuntimeError, match="another run"):
        store.commit(rows, base=-1)


def test_scheduled_runs_carry_the_real_time(spark, small_dir):
    start = datetime.now(timezone.utc)
    store = refresh.summary_store(spark, new_work_dir(spark, "test-now"))
    report = refresh.refresh_route_summary(read_trips(spark, f"{small_dir}/taxi_rides.parquet"), store)
    stamp = store.read().agg(F.min(F.unix_micros("created_at"))).first()[0]
    assert stamp >= int(start.timestamp()) * 1_000_000
    assert store.latest()["new_trips"] == report.new_trips > 0


def test_repair_returns_one_row_per_route(spark, small_dir):
    repaired = repair_summary_history(spark, small_dir)
    assert repaired.count() == repaired.select("pickup_borough", "dropoff_borough").distinct().count()


def test_lookup_tables_have_no_row_limit(spark):
    # Made-up hotspots, more than any real city has.
    spots = spark.range(20_000).select(
        F.concat(F.lit("zone "), "id").alias("zone"), F.lit("Queens").alias("borough"), F.lit(40.7).alias("latitude"), F.lit(-73.9).alias("longitude"), F.lit(1.0).alias("weight")
    )
    bounds = spark.createDataFrame([("Queens", 40.5, 40.8, -74.0, -73.7)], "borough string, lat_min double, lat_max double, lon_min double, lon_max double")
    assert Geography(spots, bounds).places.select("zone").distinct().count() == 20_001  # and the street


def test_summary_stream_follows_a_trip_store(spark, small_dir):
    work = new_work_dir(spark, "test-follow")
    trips = read_trips(spark, f"{small_dir}/taxi_rides.parquet")
    store, job = TripStore(spark, f"{work}/store"), refresh.IncrementalSummary(spark, f"{work}/state")

    def follow():
        start_summary_stream(spark, store.root, job, f"{work}/checkpoint", available_now=True).awaitTermination()
        return job.published().agg(F.sum("total_trips")).first()[0]

    done = trips.where("trip_status = 'completed'")
    parts = [trips.where(F.col("trip_id") % 2 == part) for part in (0, 1)]
    store.append(parts[0], "first", datetime(2026, 4, 2, tzinfo=timezone.utc))
    parts[1].write.parquet(f"{store.root}/data/batch-crashed")  # its run ended before the marker
    assert follow() == done.where("trip_id % 2 = 0").count()
    store.append(parts[1], "late", datetime(2026, 4, 1, tzinfo=timezone.utc))
    assert follow() == done.count()


def test_a_compacted_store_remembers_its_batches(spark, small_dir):
    work = new_work_dir(spark, "test-compacted")
    trips = read_trips(spark, f"{small_dir}/taxi_rides.parquet").limit(20)
    store = TripStore(spark, f"{work}/a")
    assert store.append(trips, "one")
    again = store.compact_into(f"{work}/b").compact_into(f"{work}/c")
    assert not again.append(trips, "one") and again.append(trips, "two")
    assert again.read().count() == 40


def test_a_failed_publication_is_repeated(spark, small_dir, monkeypatch):
    store = refresh.summary_store(spark, new_work_dir(spark, "test-publish"))
    trips, target = read_trips(spark, f"{small_dir}/taxi_rides.parquet"), ("jdbc:none", "summary", {})
    published = []

    def broken(*args):
        raise ConnectionError("database is away")

    monkeypatch.setattr(refresh, "write_jdbc_snapshot", broken)
    with pytest.raises(ConnectionError):
        refresh.refresh_route_summary(trips, store, jdbc_target=target)
    monkeypatch.setattr(refresh, "write_jdbc_snapshot", lambda frame, *to: published.append(frame.count()))
    for _ in range(2):
        assert not refresh.refresh_route_summary(trips, store, jdbc_target=target).ran
    assert published == [store.read().count()]
