"""Exact, mergeable route state.

One state row per (route, company) holds the completed-trip count, the
exact sum (in cents and parts of a cent) and non-NULL count of each measure, the label sets and the time
of the last run that added trips.  Merging two states is a union and one
``groupBy`` of sums, maxima and set unions, so the order and split of the
batches cannot change the result, and publishing rounds only at the end.
The state has one row per route and company, however many trips it
summarises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.operators.filters import completed_trips
from cabmeter.functions.labels import join_labels
from cabmeter.functions.numeric import cent_rest, parse_number, rounded_mean, text_to_cents, to_cents
from cabmeter.schemas import LABELS, MEASURES, ROUTE, SUMMARY_COLUMNS

STATE_KEYS = ROUTE + ["taxi_company"]
STATE_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in STATE_KEYS]
    + [T.StructField("trips", T.LongType())]
    + [
        T.StructField(f"{measure}_{part}", T.LongType())
        for measure, _ in MEASURES
        for part in ("cents", "rest", "n")
    ]
    + [T.StructField(name, T.ArrayType(T.StringType())) for _, name in LABELS]
    + [T.StructField("updated_at", T.TimestampType())]
)


def measure_cents(trips: DataFrame) -> DataFrame:
    """Add each averaged measure (distance, duration, fare) as whole cents, and
    what that leaves out as ``_rest``."""
    fare = parse_number(F.col("fare_amount"))
    return trips.withColumns(
        {
            "trip_distance_cents": to_cents(F.col("trip_distance")),
            "trip_duration_minutes_cents": F.col("trip_duration_minutes").cast("long") * 100,
            "trip_duration_minutes_rest": F.lit(0).cast("long"),
            "fare_cents": text_to_cents(F.col("fare_amount")),
        }
    ).withColumns(
        {
            "trip_distance_rest": cent_rest(F.col("trip_distance"), F.col("trip_distance_cents")),
            "fare_rest": cent_rest(fare, F.col("fare_cents")),
        }
    )


def trip_state(trips: DataFrame, stamp: Column) -> DataFrame:
    """The state of a batch of trips: its completed trips by route and
    company, stamped with the batch's time.

    The raw rows are first reduced by every grouping key together (route,
    company and the three labels) with plain sums and counts, which Spark
    runs as a code-generated hash aggregate before the shuffle; the label
    sets are then collected from that much smaller result.
    """
    cents = measure_cents(completed_trips(trips))
    fine_keys = STATE_KEYS + [label for label, _ in LABELS]
    partial = [F.count(F.lit(1)).alias("trips")]
    for measure, _ in MEASURES:
        partial.append(F.sum(f"{measure}_cents").alias(f"{measure}_cents"))
        partial.append(F.sum(f"{measure}_rest").alias(f"{measure}_rest"))
        partial.append(F.count(f"{measure}_cents").alias(f"{measure}_n"))
    fine = cents.groupBy(*fine_keys).agg(*partial)
    merged = [F.sum("trips").alias("trips")]
    for measure, _ in MEASURES:
        merged.append(F.sum(f"{measure}_cents").alias(f"{measure}_cents"))
        merged.append(F.sum(f"{measure}_rest").alias(f"{measure}_rest"))
        merged.append(F.sum(f"{measure}_n").alias(f"{measure}_n"))
    for label, name in LABELS:
        merged.append(F.collect_set(label).alias(name))
    grouped = fine.groupBy(*STATE_KEYS).agg(*merged)
    return grouped.withColumn("updated_at", stamp).select(STATE_SCHEMA.fieldNames())


def merge_states(*states: DataFrame) -> DataFrame:
    """Several states as one: sums added, sets united, newest stamp kept."""
    stacked = states[0].select(STATE_SCHEMA.fieldNames())
    for other in states[1:]:
        stacked = stacked.unionByName(other.select(STATE_SCHEMA.fieldNames()))
    aggs = [F.sum("trips").alias("trips")]
    for measure, _ in MEASURES:
        aggs.append(F.sum(f"{measure}_cents").alias(f"{measure}_cents"))
        aggs.append(F.sum(f"{measure}_rest").alias(f"{measure}_rest"))
        aggs.append(F.sum(f"{measure}_n").alias(f"{measure}_n"))
    for _, name in LABELS:
        aggs.append(F.array_distinct(F.flatten(F.collect_list(name))).alias(name))
    aggs.append(F.max("updated_at").alias("updated_at"))
    return stacked.groupBy(*STATE_KEYS).agg(*aggs).select(STATE_SCHEMA.fieldNames())


def publish_state(state: DataFrame) -> DataFrame:
    """The route summary of a state: one row per route, averages rounded
    from the exact sums, the top company by trips (lowest name on ties)."""
    company = F.col("taxi_company")
    aggs = [F.sum("trips").alias("total_trips")]
    for measure, name in MEASURES:
        aggs.append(
            rounded_mean(F.sum(f"{measure}_cents"), F.sum(f"{measure}_n"), F.sum(f"{measure}_rest")).alias(name)
        )
    for _, name in LABELS:
        aggs.append(join_labels(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name))
    aggs.append(
        F.min_by(
            F.when(company.isNotNull(), company),
            F.when(company.isNotNull(), F.struct((-F.col("trips")).alias("t"), company.alias("c"))),
        ).alias("most_used_taxi_company")
    )
    aggs.append(F.max("updated_at").alias("created_at"))
    return state.groupBy(*ROUTE).agg(*aggs).select(SUMMARY_COLUMNS)
