"""Route reports over the trip table.

Each report reads ``taxi_rides`` once, keeps completed trips and groups
them by route in one aggregation; the narrower reports are projections
of the full summary, and Catalyst drops the aggregates and scan columns a
projection does not use.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabmeter.functions.clock import DEFAULT_RUN_AT
from cabmeter.operators import route_summary as rs
from cabmeter.operators.filters import completed_trips, high_water_mark, with_numeric_fare
from cabmeter.plans.sql_parts import DONE_TRIPS, FARE_DOUBLE, mean_of_cents, summary_select
from cabmeter.schemas import ROUTE
from cabmeter.sources.tables import read_trips, table_path


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, table_path(tables_dir, "taxi_rides"))


def route_summary(
    spark: SparkSession, tables_dir: str, run_at: datetime | None = DEFAULT_RUN_AT
) -> DataFrame:
    """One row per route over completed trips: trip count, exact averages
    rounded to cents, sorted label lists, most used company, run stamp."""
    return rs.summarize_routes(trips(spark, tables_dir), run_at)


ROUTE_SUMMARY_SQL = summary_select("taxi_rides")


def route_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed trips per directed route."""
    return route_summary(spark, tables_dir).select(*ROUTE, "total_trips")


ROUTE_TRIP_COUNTS_SQL = f"SELECT pickup_borough, dropoff_borough, total_trips FROM ({ROUTE_SUMMARY_SQL})"


def route_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average distance, duration and fare of each route's completed trips."""
    return route_summary(spark, tables_dir).select(
        *ROUTE, "avg_trip_distance", "avg_trip_duration_minutes", "avg_fare_amount"
    )


ROUTE_AVERAGES_SQL = (
    "SELECT pickup_borough, dropoff_borough, avg_trip_distance, "
    f"avg_trip_duration_minutes, avg_fare_amount FROM ({ROUTE_SUMMARY_SQL})"
)


def route_label_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment methods, statuses and rate types seen on each route."""
    return route_summary(spark, tables_dir).select(
        *ROUTE, "payment_methods", "trip_status_summary", "rate_type_summary"
    )


ROUTE_LABEL_SETS_SQL = (
    "SELECT pickup_borough, dropoff_borough, payment_methods, trip_status_summary, "
    f"rate_type_summary FROM ({ROUTE_SUMMARY_SQL})"
)


def route_top_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company with the most completed trips per route, ties to the lowest name."""
    return route_summary(spark, tables_dir).select(*ROUTE, "most_used_taxi_company")


ROUTE_TOP_COMPANY_SQL = (
    f"SELECT pickup_borough, dropoff_borough, most_used_taxi_company FROM ({ROUTE_SUMMARY_SQL})"
)


def report_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting projection: route, trips, average distance and fare, stamp."""
    return route_summary(spark, tables_dir).select(
        *ROUTE, "total_trips", "avg_trip_distance", "avg_fare_amount", "created_at"
    )


REPORT_COLUMNS_SQL = (
    "SELECT pickup_borough, dropoff_borough, total_trips, avg_trip_distance, "
    f"avg_fare_amount, created_at FROM ({ROUTE_SUMMARY_SQL})"
)


def top_routes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k busiest routes, ranked, with average distance and fare."""
    return rs.top_routes(route_summary(spark, tables_dir), k)


TOP_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_trips DESC, pickup_borough ASC NULLS LAST,
                               dropoff_borough ASC NULLS LAST) AS INTEGER) AS rank,
       pickup_borough, dropoff_borough, total_trips, avg_trip_distance, avg_fare_amount, created_at
FROM ({ROUTE_SUMMARY_SQL})
ORDER BY rank LIMIT 5
"""


def preview_summary(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first n routes of the summary in route order, text untruncated."""
    return rs.preview_summary(route_summary(spark, tables_dir), n).select(
        *ROUTE,
        "total_trips",
        "avg_trip_distance",
        "avg_trip_duration_minutes",
        "avg_fare_amount",
        "payment_methods",
    )


PREVIEW_SUMMARY_SQL = f"""
SELECT pickup_borough, dropoff_borough, total_trips, avg_trip_distance,
       avg_trip_duration_minutes, avg_fare_amount, payment_methods
FROM ({ROUTE_SUMMARY_SQL})
ORDER BY pickup_borough ASC NULLS LAST, dropoff_borough ASC NULLS LAST LIMIT 10
"""


def cross_borough_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed trips within one borough versus across boroughs."""
    return rs.cross_borough_share(trips(spark, tables_dir))


CROSS_BOROUGH_SHARE_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL
                          AND pickup_borough = dropoff_borough) AS same_borough_trips,
         count(*) FILTER (WHERE pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL
                          AND pickup_borough <> dropoff_borough) AS cross_borough_trips,
         count(*) FILTER (WHERE pickup_borough IS NULL OR dropoff_borough IS NULL) AS unknown_trips
  FROM taxi_rides WHERE trip_status = 'completed'
)
SELECT same_borough_trips, cross_borough_trips, unknown_trips,
       CASE WHEN same_borough_trips + cross_borough_trips > 0
            THEN CAST(cross_borough_trips AS DOUBLE) / CAST(same_borough_trips + cross_borough_trips AS DOUBLE)
       END AS cross_share
FROM c
"""


def completed_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose status is exactly 'completed', all 20 columns."""
    return completed_trips(trips(spark, tables_dir))


COMPLETED_TRIPS_SQL = "SELECT * FROM taxi_rides WHERE trip_status = 'completed'"


def numeric_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip's fare text beside its value as a number (NULL if unreadable)."""
    return with_numeric_fare(trips(spark, tables_dir)).select(
        "trip_id", "fare_amount", "fare_amount_numeric"
    )


NUMERIC_FARE_SQL = f"SELECT trip_id, fare_amount, {FARE_DOUBLE} AS fare_amount_numeric FROM taxi_rides"


def trip_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest ingestion time in the trip table: the next run's mark."""
    return high_water_mark(trips(spark, tables_dir))


HIGH_WATER_MARK_SQL = "SELECT max(created_at) AS mark, count(*) AS trips_read FROM taxi_rides"


def scan_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trip table with its fixed 20-column schema, rows as stored."""
    return trips(spark, tables_dir)


SCAN_TRIPS_SQL = "SELECT * FROM taxi_rides"



def route_daily_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed trips, average distance and fare per route and pickup day."""
    return rs.route_daily_trends(trips(spark, tables_dir))


ROUTE_DAILY_TRENDS_SQL = f"""
WITH done AS ({DONE_TRIPS.format(source='taxi_rides')})
SELECT pickup_borough, dropoff_borough,
       CAST(make_timestamp(epoch_us(pickup_datetime)) AS DATE) AS pickup_date,
       count(*) AS total_trips,
       {mean_of_cents('dist_c')} AS avg_trip_distance,
       {mean_of_cents('fare_c')} AS avg_fare_amount
FROM done GROUP BY ALL
"""


def company_route_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed trips per route and company with each company's share and rank."""
    return rs.company_route_share(trips(spark, tables_dir))


COMPANY_ROUTE_SHARE_SQL = """
WITH c AS (
  SELECT pickup_borough, dropoff_borough, taxi_company, count(*) AS trips
  FROM taxi_rides WHERE trip_status = 'completed' GROUP BY ALL
)
SELECT pickup_borough, dropoff_borough, taxi_company, trips,
       sum(trips) OVER (PARTITION BY pickup_borough, dropoff_borough) AS route_trips,
       CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY pickup_borough, dropoff_borough) AS share,
       CAST(row_number() OVER (PARTITION BY pickup_borough, dropoff_borough
                               ORDER BY trips DESC, taxi_company ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""


def hourly_rate_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed trips per pickup hour and rate type, with shares per hour."""
    return rs.hourly_rate_mix(trips(spark, tables_dir))


HOURLY_RATE_MIX_SQL = """
WITH c AS (
  SELECT CAST((((epoch_us(pickup_datetime) % 86400000000) + 86400000000) % 86400000000) // 3600000000 AS INTEGER)
           AS pickup_hour,
         rate_type, count(*) AS total_trips
  FROM taxi_rides WHERE trip_status = 'completed' GROUP BY ALL
)
SELECT pickup_hour, rate_type, total_trips,
       CAST(total_trips AS DOUBLE) / sum(total_trips) OVER (PARTITION BY pickup_hour) AS share
FROM c
"""


def route_fare_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare per mile of completed trips per route and rate type."""
    return rs.route_fare_per_mile(trips(spark, tables_dir))


ROUTE_FARE_PER_MILE_SQL = f"""
WITH done AS ({DONE_TRIPS.format(source='taxi_rides')}),
g AS (
  SELECT pickup_borough, dropoff_borough, rate_type, count(*) AS total_trips,
         count(*) FILTER (WHERE fare_c IS NOT NULL AND dist_c IS NOT NULL) AS priced_trips,
         sum(fare_c) FILTER (WHERE fare_c IS NOT NULL AND dist_c IS NOT NULL) AS f,
         sum(dist_c) FILTER (WHERE fare_c IS NOT NULL AND dist_c IS NOT NULL) AS d
  FROM done GROUP BY ALL
)
SELECT pickup_borough, dropoff_borough, rate_type, total_trips, priced_trips,
       CASE WHEN d > 0 THEN CAST((200 * f + d) // (2 * d) AS DOUBLE) / CAST(100 AS DOUBLE) END AS fare_per_mile
FROM g
"""
