from pyspark.sql import functions as F

from cabmeter.plans import stream_jobs, storage_jobs
from cabmeter.plans.route_reports import route_summary

SUMMARY_VALUES = [
    "pickup_borough", "dropoff_borough", "total_trips", "avg_trip_distance", "avg_trip_duration_minutes",
    "avg_fare_amount", "payment_methods", "most_used_taxi_company", "trip_status_summary", "rate_type_summary",
]


def _rows(frame, columns):
    return sorted(map(tuple, frame.select(*columns).collect()), key=repr)


def test_stream_summary_equals_batch_summary(spark, odd_dir):
    streamed = stream_jobs.stream_route_summary(spark, odd_dir)
    assert _rows(streamed, SUMMARY_VALUES) == _rows(route_summary(spark, odd_dir), SUMMARY_VALUES)
    assert streamed.where(F.col("created_at").isNull()).count() == 0


def test_trip_stream_equals_batch_ingest(spark, odd_dir):
    import datetime as dt

    started = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000)
    streamed = stream_jobs.stream_trips(spark, odd_dir)
    first_stamp = streamed.agg(F.min(F.unix_micros("created_at"))).first()[0]
    assert first_stamp >= started - 1_000_000
    batch = storage_jobs.ingest_priced_trips(spark, odd_dir)
    columns = [c for c in batch.columns if c != "created_at"]
    assert streamed.count() == batch.count() == streamed.select("trip_id").distinct().count()
    assert _rows(streamed, columns) == _rows(batch, columns)
