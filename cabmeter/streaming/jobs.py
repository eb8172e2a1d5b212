"""Streaming jobs.

Both write through ``foreachBatch`` into stores that commit a batch id at
most once: Spark's checkpoint gives each micro-batch a stable id, and a
batch replayed after a failure between the write and the checkpoint's own
commit is recognised and skipped, so every row lands exactly once.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabmeter.operators.enrichment import requests_to_trips
from cabmeter.plans.refresh import IncrementalSummary
from cabmeter.schemas import REQUEST_SCHEMA, STORED_TRIP_SCHEMA
from cabmeter.sources.store import MARKER, SharedFiles, TripStore, is_trip_store
from cabmeter.streaming.sources import parquet_stream


def _trigger(writer, every: str, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)


def _feed(spark: SparkSession, checkpoint: str) -> str:
    """The id Spark gave the stream when it made the checkpoint: batch numbers start again with a new one."""
    return json.loads(SharedFiles(spark, checkpoint).read_text("metadata"))["id"]


def start_trip_stream(
    spark: SparkSession,
    requests_path: str,
    store: TripStore,
    checkpoint: str,
    every: str = "1 minute",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Price requests as they arrive and append each micro-batch to the
    trip store, stamped with the batch's commit time."""
    requests = parquet_stream(spark, requests_path, REQUEST_SCHEMA, max_files_per_trigger)
    trips = requests_to_trips(requests)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        store.append(batch, f"{_feed(spark, checkpoint)}-{batch_id:012d}", datetime.now(timezone.utc), keep_ids=True)

    writer = trips.writeStream.foreachBatch(append_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, every, available_now).start()


def start_summary_stream(
    spark: SparkSession,
    trips_path: str,
    summary: IncrementalSummary,
    checkpoint: str,
    every: str = "10 minutes",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the all-time route summary current from the trip table.

    No event-time watermark is set: trips are selected by arrival, so a
    pickup hours old is still counted.  Each micro-batch is folded into
    the exact state and a new snapshot is published.

    ``trips_path`` is a Parquet table or a trip store that holds a batch.  Of
    a store, the stream follows the commits: each new marker names a folder
    to fold in, so late batches count and uncommitted ones do not.
    """
    from_store = is_trip_store(spark, trips_path)
    if from_store:
        markers = spark.readStream.schema(MARKER)
        if max_files_per_trigger:
            markers = markers.option("maxFilesPerTrigger", str(max_files_per_trigger))
        trips = markers.json(f"{trips_path.rstrip('/')}/{TripStore.BATCHES}")
    else:
        trips = parquet_stream(spark, trips_path, STORED_TRIP_SCHEMA, max_files_per_trigger)

    def fold_batch(batch: DataFrame, batch_id: int) -> None:
        if from_store:
            folders = [f"{trips_path.rstrip('/')}/{row.data}" for row in batch.select("data").collect()]
            if not folders:
                return
            batch = spark.read.schema(STORED_TRIP_SCHEMA).parquet(*folders)
        summary.run(batch, run_at=datetime.now(timezone.utc), batch_id=batch_id, feed=_feed(spark, checkpoint))

    writer = trips.writeStream.foreachBatch(fold_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, every, available_now).start()
