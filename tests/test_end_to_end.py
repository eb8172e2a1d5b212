"""Generated trips flow through the trip store into the refreshed summary."""

import datetime as dt

from cabmeter.operators.route_summary import summarize_routes
from cabmeter.operators.synthetic import Geography, as_stored_trips, generate_trips
from cabmeter.plans import refresh
from cabmeter.schemas import TRIP_COLUMNS
from cabmeter.session import new_work_dir
from cabmeter.sources.store import TripStore

VALUES = [
    "pickup_borough", "dropoff_borough", "total_trips", "avg_trip_distance", "avg_trip_duration_minutes",
    "avg_fare_amount", "payment_methods", "most_used_taxi_company", "trip_status_summary", "rate_type_summary",
]


def _rows(frame):
    return sorted(map(tuple, frame.select(*VALUES).collect()), key=repr)


def test_generated_trips_appended_and_refreshed(spark, small_dir):
    geography = Geography(
        spark.read.parquet(f"{small_dir}/hotspots.parquet"), spark.read.parquet(f"{small_dir}/borough_bounds.parquet")
    )
    ids = spark.read.parquet(f"{small_dir}/ride_requests.parquet").select("request_id", "requested_at")
    trips = as_stored_trips(generate_trips(ids, geography)).select(*TRIP_COLUMNS)
    first, second = trips.randomSplit([1.0, 1.0], seed=3)
    work = new_work_dir(spark, "test-end-to-end")
    store = TripStore(spark, f"{work}/trips")
    summary = refresh.summary_store(spark, f"{work}/summary")
    day = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    store.append(first, "batch-1", day)
    refresh.refresh_route_summary(store.read(), summary, run_at=day + dt.timedelta(minutes=10))
    store.append(second, "batch-2", day + dt.timedelta(minutes=15))
    mark = summary.latest()["mark"]
    report = refresh.refresh_route_summary(store.read(since_micros=mark), summary, run_at=day + dt.timedelta(minutes=20))
    assert report.ran and report.new_trips == store.read(since_micros=mark).count()
    # the refresh merges rounded averages, so compare what merges exactly
    exact = ["pickup_borough", "dropoff_borough", "total_trips", "payment_methods", "trip_status_summary",
             "rate_type_summary"]
    got = sorted(map(tuple, summary.read().select(*exact).collect()), key=repr)
    assert got == sorted(map(tuple, summarize_routes(store.read()).select(*exact).collect()), key=repr)
    # the exact incremental job over the same batches equals the one-shot summary
    job = refresh.IncrementalSummary(spark, f"{work}/exact")
    job.run(store.read().where("created_at <= timestamp'2026-04-01 00:00:00'"), run_at=day)
    job.run(store.read(), run_at=day + dt.timedelta(minutes=20))
    assert _rows(job.published()) == _rows(summarize_routes(store.read()))
