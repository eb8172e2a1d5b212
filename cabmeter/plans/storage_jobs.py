"""Jobs that write: refresh runs, snapshots and trip-store appends.

Each job writes into a new folder under the session's shared checkpoint
folder and returns what it reads back from the committed result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabmeter.functions.clock import DEFAULT_RUN_AT
from cabmeter.operators.enrichment import requests_to_trips
from cabmeter.operators.history import summary_history
from cabmeter.operators.route_summary import summarize_routes
from cabmeter.plans import refresh
from cabmeter.plans.enrichment_reports import PRICED_REQUESTS_SQL
from cabmeter.plans.increment_reports import LATEST_STORED_ROWS, NEW_SUMMARY
from cabmeter.plans.route_reports import ROUTE_SUMMARY_SQL
from cabmeter.plans.sql_parts import DONE_TRIPS, SAME_ROUTE, label_list, mean_of_cents, summary_select
from cabmeter.schemas import TRIP_COLUMNS
from cabmeter.session import new_work_dir
from cabmeter.sources.store import TripStore
from cabmeter.sources.tables import read_requests, read_trips, table_path, write_jdbc_snapshot


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, table_path(tables_dir, "taxi_rides"))


def refresh_route_summary(
    spark: SparkSession, tables_dir: str, run_at: datetime | None = DEFAULT_RUN_AT
) -> DataFrame:
    """Run the refresh job once over the stored summary and the trip table
    and return the replacing snapshot.

    The stored summary table is adopted as the store's first snapshot, so
    its newest stamp is the mark and its newest row per route the base.
    """
    store = refresh.summary_store(spark, new_work_dir(spark, "route-summary"))
    refresh.adopt_summary(store, table_path(tables_dir, "processed_rides"))
    refresh.refresh_route_summary(_trips(spark, tables_dir), store, run_at)
    return store.read()


def _list_items(column: str) -> str:
    return f"list_filter(string_split({column}, ', '), lambda x: x <> '')"


def _sorted_set(items: str) -> str:
    return f"array_to_string(list_sort(list_distinct({items})), ', ')"


_MERGED_AVG = (
    "(sign((o.{c} * o.total_trips + n.{c} * n.total_trips) / (o.total_trips + n.total_trips))"
    " * floor(abs((o.{c} * o.total_trips + n.{c} * n.total_trips) / (o.total_trips + n.total_trips))"
    " * 100.0 + 0.5) / 100.0)"
)
REFRESH_ROUTE_SUMMARY_SQL = f"""
WITH o AS (SELECT * FROM {LATEST_STORED_ROWS}), n AS (SELECT * FROM {NEW_SUMMARY})
SELECT o.pickup_borough, o.dropoff_borough, o.total_trips + n.total_trips AS total_trips,
       {_MERGED_AVG.format(c='avg_trip_distance')} AS avg_trip_distance,
       {_MERGED_AVG.format(c='avg_trip_duration_minutes')} AS avg_trip_duration_minutes,
       {_MERGED_AVG.format(c='avg_fare_amount')} AS avg_fare_amount,
       {_sorted_set(f"list_concat({_list_items('o.payment_methods')}, {_list_items('n.payment_methods')})")}
         AS payment_methods,
       n.most_used_taxi_company,
       {_sorted_set(f"list_concat({_list_items('o.trip_status_summary')}, {_list_items('n.trip_status_summary')})")}
         AS trip_status_summary,
       {_sorted_set(f"list_concat({_list_items('o.rate_type_summary')}, {_list_items('n.rate_type_summary')})")}
         AS rate_type_summary,
       n.created_at
FROM o JOIN n ON {SAME_ROUTE.format(a='o', b='n')}
UNION ALL
SELECT o.pickup_borough, o.dropoff_borough, o.total_trips, o.avg_trip_distance, o.avg_trip_duration_minutes,
       o.avg_fare_amount, {_sorted_set(_list_items('o.payment_methods'))}, o.most_used_taxi_company,
       {_sorted_set(_list_items('o.trip_status_summary'))}, {_sorted_set(_list_items('o.rate_type_summary'))},
       o.created_at
FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE {SAME_ROUTE.format(a='o', b='n')})
UNION ALL
SELECT n.* FROM n WHERE NOT EXISTS (SELECT 1 FROM o WHERE {SAME_ROUTE.format(a='o', b='n')})
"""


def bootstrap_route_summary(
    spark: SparkSession, tables_dir: str, run_at: datetime | None = DEFAULT_RUN_AT
) -> DataFrame:
    """First refresh run with no stored summary: every trip is new."""
    store = refresh.summary_store(spark, new_work_dir(spark, "route-summary"))
    refresh.refresh_route_summary(_trips(spark, tables_dir), store, run_at)
    return store.read()


BOOTSTRAP_ROUTE_SUMMARY_SQL = ROUTE_SUMMARY_SQL


def write_summary(
    spark: SparkSession,
    tables_dir: str,
    run_at: datetime | None = DEFAULT_RUN_AT,
    jdbc_target: tuple[str, str, dict] | None = None,
) -> DataFrame:
    """Save the summary of all completed trips as the new snapshot over a
    store holding the old summary; readers then see only the new rows.

    With ``jdbc_target`` (url, table, properties) the committed rows are
    also published to a database table, replacing its rows.
    """
    store = refresh.summary_store(spark, new_work_dir(spark, "route-summary"))
    refresh.adopt_summary(store, table_path(tables_dir, "processed_rides"))
    committed = store.commit(summarize_routes(_trips(spark, tables_dir), run_at))
    if jdbc_target:
        url, table, properties = jdbc_target
        write_jdbc_snapshot(store.read(committed), url, table, properties)
    return store.read(committed)


WRITE_SUMMARY_SQL = ROUTE_SUMMARY_SQL


def append_trips(spark: SparkSession, tables_dir: str, run_at: datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    """Append every stored trip, as an insert would supply it, to an empty
    trip store: stamped with the run time and given new ids."""
    store = TripStore(spark, new_work_dir(spark, "trip-store"))
    store.append(_trips(spark, tables_dir).select(*TRIP_COLUMNS), "taxi_rides", run_at or DEFAULT_RUN_AT)
    return store.read()


def ingest_priced_trips(spark: SparkSession, tables_dir: str, run_at: datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    """Price pending requests and append them to a trip store; the trip id
    is the request id and the ingestion stamp the run time."""
    store = TripStore(spark, new_work_dir(spark, "trip-store"))
    requests = read_requests(spark, table_path(tables_dir, "ride_requests"))
    store.append(requests_to_trips(requests), "ride_requests", run_at or DEFAULT_RUN_AT, keep_ids=True)
    return store.read()


INGEST_PRICED_TRIPS_SQL = f"""
SELECT pickup_datetime, dropoff_datetime, passenger_count, d AS trip_distance, m AS trip_duration_minutes,
       pickup_latitude, pickup_longitude, pickup_borough, pickup_zone,
       dropoff_latitude, dropoff_longitude, dropoff_borough, dropoff_zone,
       CASE WHEN fare IS NOT NULL THEN printf('%.2f', fare) END AS fare_amount,
       payment_method, taxi_company, rate_type, trip_status,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS created_at, request_id AS trip_id
FROM ({PRICED_REQUESTS_SQL})
"""


def ingest_and_refresh_summary(spark: SparkSession, tables_dir: str, run_at: datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    """Load the stored trips into a trip store and summarise them, then ingest
    the waiting requests and refresh the summary from that store."""
    work = new_work_dir(spark, "ingest-refresh")
    store, summary = TripStore(spark, f"{work}/trips"), refresh.IncrementalSummary(spark, f"{work}/summary")
    store.append(_trips(spark, tables_dir), "taxi_rides", keep_ids=True, keep_stamps=True)
    summary.run(store, run_at)
    requests = read_requests(spark, table_path(tables_dir, "ride_requests"))
    refresh.ingest_and_refresh(requests, store, summary, "ride_requests", run_at or DEFAULT_RUN_AT)
    return summary.published()


INGEST_AND_REFRESH_SUMMARY_SQL = summary_select(f"(SELECT * FROM taxi_rides UNION ALL BY NAME {INGEST_PRICED_TRIPS_SQL})")


def rebuild_summary_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write what the route summary should have shown after every ten-minute run, and return it."""
    store = refresh.summary_store(spark, new_work_dir(spark, "summary-history"))
    return store.read(store.commit(summary_history(_trips(spark, tables_dir))))


REBUILD_SUMMARY_HISTORY_SQL = f"""
WITH done AS ({DONE_TRIPS.format(source='taxi_rides')}),
runs AS (SELECT DISTINCT pickup_borough, dropoff_borough, make_timestamptz((epoch_us(created_at) + 599999999) // 600000000 * 600000000) AS run FROM done),
covered AS (SELECT r.run, d.* FROM runs r JOIN done d ON {SAME_ROUTE.format(a='r', b='d')} AND d.created_at <= r.run),
company AS (
  SELECT pickup_borough, dropoff_borough, run, taxi_company,
         row_number() OVER (PARTITION BY pickup_borough, dropoff_borough, run ORDER BY count(*) DESC, taxi_company) AS rk
  FROM covered WHERE taxi_company IS NOT NULL GROUP BY pickup_borough, dropoff_borough, run, taxi_company),
agg AS (
  SELECT pickup_borough, dropoff_borough, run, count(*) AS total_trips, {mean_of_cents('dist_c')} AS avg_trip_distance,
         {mean_of_cents('dur_c')} AS avg_trip_duration_minutes, {mean_of_cents('fare_c')} AS avg_fare_amount,
         {label_list('payment_method')} AS payment_methods, {label_list('trip_status')} AS trip_status_summary, {label_list('rate_type')} AS rate_type_summary
  FROM covered GROUP BY pickup_borough, dropoff_borough, run)
SELECT a.pickup_borough, a.dropoff_borough, total_trips, avg_trip_distance, avg_trip_duration_minutes, avg_fare_amount,
       payment_methods, c.taxi_company AS most_used_taxi_company, trip_status_summary, rate_type_summary, a.run AS created_at
FROM agg a LEFT JOIN company c ON {SAME_ROUTE.format(a='a', b='c')} AND a.run = c.run AND c.rk = 1
"""
