"""The streaming jobs run once over all available input.

In production the streams run on their schedules (a trip batch a minute,
a summary every ten minutes); here each processes everything available
and stops, and the function returns what the stream published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabmeter.plans.refresh import IncrementalSummary
from cabmeter.session import new_work_dir
from cabmeter.sources.store import TripStore
from cabmeter.sources.tables import table_path
from cabmeter.streaming.jobs import start_summary_stream, start_trip_stream


def stream_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price every request through the trip stream; return the trip store."""
    work = new_work_dir(spark, "trip-stream")
    store = TripStore(spark, f"{work}/store")
    query = start_trip_stream(
        spark, table_path(tables_dir, "ride_requests"), store, f"{work}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return store.read()


def stream_route_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the whole trip table through the summary stream; return the
    published summary."""
    work = new_work_dir(spark, "summary-stream")
    summary = IncrementalSummary(spark, f"{work}/state")
    query = start_summary_stream(
        spark, table_path(tables_dir, "taxi_rides"), summary, f"{work}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return summary.published()
