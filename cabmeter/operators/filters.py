"""Row selection and per-row columns over trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.numeric import parse_number

COMPLETED = "completed"


def completed_trips(trips: DataFrame) -> DataFrame:
    """Trips whose status is exactly 'completed' (case and spaces matter)."""
    return trips.where(F.col("trip_status") == F.lit(COMPLETED))


def mark_literal(mark_micros: int):
    """A mark held as epoch microseconds, as a timestamp literal."""
    return F.timestamp_micros(F.lit(mark_micros).cast("long"))


def trips_since(trips: DataFrame, mark_micros: int | None) -> DataFrame:
    """Trips ingested strictly after the mark; every trip when there is none.

    Marks are epoch microseconds so no clock or zone can shift them.  The
    mark folds to a literal, so the comparison reaches the Parquet reader
    as a pushed filter and skips row groups ingested before it.
    """
    if mark_micros is None:
        return trips
    return trips.where(F.col("created_at") > mark_literal(mark_micros))


def with_numeric_fare(trips: DataFrame, name: str = "fare_amount_numeric") -> DataFrame:
    """Add the fare text read as a number; unreadable text gives NULL."""
    return trips.withColumn(name, parse_number(F.col("fare_amount")))


def high_water_mark(table: DataFrame) -> DataFrame:
    """One row: the greatest ``created_at`` and the number of rows read."""
    return table.agg(
        F.max("created_at").alias("mark"), F.count(F.lit(1)).alias("trips_read")
    )


def stored_mark(table: DataFrame) -> int | None:
    """The newest ``created_at`` of a table in epoch microseconds, or None
    when it is empty.

    A single value is brought to the driver so that later filters on it
    are literals the scan can push down.
    """
    return table.agg(F.max(F.unix_micros("created_at"))).first()[0]
