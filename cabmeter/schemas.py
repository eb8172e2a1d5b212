"""Table schemas and column groups."""

from __future__ import annotations

from pyspark.sql import types as T

ROUTE = ["pickup_borough", "dropoff_borough"]

# The 18 columns an insert supplies, in table order.
TRIP_FIELDS = [
    T.StructField("pickup_datetime", T.TimestampType()),
    T.StructField("dropoff_datetime", T.TimestampType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("trip_duration_minutes", T.IntegerType()),
    T.StructField("pickup_latitude", T.DoubleType()),
    T.StructField("pickup_longitude", T.DoubleType()),
    T.StructField("pickup_borough", T.StringType()),
    T.StructField("pickup_zone", T.StringType()),
    T.StructField("dropoff_latitude", T.DoubleType()),
    T.StructField("dropoff_longitude", T.DoubleType()),
    T.StructField("dropoff_borough", T.StringType()),
    T.StructField("dropoff_zone", T.StringType()),
    T.StructField("fare_amount", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("taxi_company", T.StringType()),
    T.StructField("rate_type", T.StringType()),
    T.StructField("trip_status", T.StringType()),
]
TRIP_COLUMNS = [f.name for f in TRIP_FIELDS]

# Stored trips add the ingestion stamp set by the store and the store's id.
STORED_TRIP_SCHEMA = T.StructType(
    TRIP_FIELDS
    + [
        T.StructField("created_at", T.TimestampType()),
        T.StructField("trip_id", T.LongType()),
    ]
)
STORED_TRIP_COLUMNS = STORED_TRIP_SCHEMA.fieldNames()

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("pickup_borough", T.StringType()),
        T.StructField("dropoff_borough", T.StringType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("avg_trip_distance", T.DoubleType()),
        T.StructField("avg_trip_duration_minutes", T.DoubleType()),
        T.StructField("avg_fare_amount", T.DoubleType()),
        T.StructField("payment_methods", T.StringType()),
        T.StructField("most_used_taxi_company", T.StringType()),
        T.StructField("trip_status_summary", T.StringType()),
        T.StructField("rate_type_summary", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
SUMMARY_COLUMNS = SUMMARY_SCHEMA.fieldNames()

# Measures averaged per route, as (trip column, summary column).
MEASURES = [
    ("trip_distance", "avg_trip_distance"),
    ("trip_duration_minutes", "avg_trip_duration_minutes"),
    ("fare", "avg_fare_amount"),
]
# Label columns listed per route, as (trip column, summary column).
LABELS = [
    ("payment_method", "payment_methods"),
    ("trip_status", "trip_status_summary"),
    ("rate_type", "rate_type_summary"),
]

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("pickup_lag_minutes", T.IntegerType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_borough", T.StringType()),
        T.StructField("pickup_zone", T.StringType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_borough", T.StringType()),
        T.StructField("dropoff_zone", T.StringType()),
        T.StructField("pace_minutes_per_mile", T.DoubleType()),
        T.StructField("traffic_factor", T.DoubleType()),
        T.StructField("tip_rate", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("taxi_company", T.StringType()),
        T.StructField("trip_status", T.StringType()),
    ]
)
