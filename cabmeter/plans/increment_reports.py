"""Reports on the next increment against the stored route summary.

The stored summary (``processed_rides``) may hold many rows per route, as
left by a writer that appended a full copy on every run.  Its newest
stamp is the mark; trips ingested strictly after it form the increment,
summarised per route exactly like the full summary.  The mark is fetched
once as a single value so that the increment filter is a literal pushed
into the trip scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabmeter.functions.clock import DEFAULT_RUN_AT
from cabmeter.operators import merge
from cabmeter.plans import refresh
from cabmeter.session import new_work_dir, shared_dir
from cabmeter.operators.filters import completed_trips, stored_mark, trips_since
from cabmeter.operators.route_summary import summarize_routes
from cabmeter.plans.sql_parts import RUN_AT, SAME_ROUTE, round_half_away, summary_select
from cabmeter.schemas import SUMMARY_COLUMNS
from cabmeter.sources.tables import read_summary, read_trips, table_path


class Increment:
    """The stored summary, its mark, and the trips and summary after it."""

    def __init__(self, spark: SparkSession, tables_dir: str, run_at: datetime | None = DEFAULT_RUN_AT):
        self.stored = read_summary(spark, table_path(tables_dir, "processed_rides"))
        self.trips = read_trips(spark, table_path(tables_dir, "taxi_rides"))
        self.mark = stored_mark(self.stored)
        self.new_trips = trips_since(self.trips, self.mark)
        self.new_summary = summarize_routes(self.new_trips, run_at)

    @property
    def new_routes(self) -> DataFrame:
        return merge.route_keys(completed_trips(self.new_trips))


def trips_since_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips ingested strictly after the stored summary's mark, any status."""
    return Increment(spark, tables_dir).new_trips


INCREMENT = (
    "(SELECT * FROM taxi_rides WHERE (SELECT max(created_at) FROM processed_rides) IS NULL "
    "OR created_at > (SELECT max(created_at) FROM processed_rides))"
)
NEW_DONE = f"(SELECT * FROM {INCREMENT} WHERE trip_status = 'completed')"
NEW_SUMMARY = f"({summary_select(INCREMENT)})"
TRIPS_SINCE_SQL = f"SELECT * FROM {INCREMENT}"


def overlapping_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes both in the stored summary and among new completed trips."""
    inc = Increment(spark, tables_dir)
    return merge.overlapping_routes(inc.stored, inc.new_routes)


OVERLAPPING_ROUTES_SQL = f"""
SELECT DISTINCT p.pickup_borough, p.dropoff_borough FROM processed_rides p
WHERE EXISTS (SELECT 1 FROM {NEW_DONE} n WHERE {SAME_ROUTE.format(a='p', b='n')})
"""


def routes_to_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose route received new completed trips."""
    inc = Increment(spark, tables_dir)
    return merge.with_routes_in(inc.stored, inc.new_routes)


ROUTES_TO_UPDATE_SQL = f"""
SELECT p.* FROM processed_rides p
WHERE EXISTS (SELECT 1 FROM {NEW_DONE} n WHERE {SAME_ROUTE.format(a='p', b='n')})
"""


def unchanged_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose route got nothing new; they pass through as they are."""
    inc = Increment(spark, tables_dir)
    return merge.without_routes_in(inc.stored, inc.new_routes)


UNCHANGED_ROUTES_SQL = f"""
SELECT p.* FROM processed_rides p
WHERE NOT EXISTS (SELECT 1 FROM {NEW_DONE} n WHERE {SAME_ROUTE.format(a='p', b='n')})
"""


def new_routes(spark: SparkSession, tables_dir: str, run_at: datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    """Increment summary rows of routes the stored summary has never seen."""
    inc = Increment(spark, tables_dir, run_at)
    return merge.without_routes_in(inc.new_summary, inc.stored)


NEW_ROUTES_SQL = f"""
SELECT n.* FROM {NEW_SUMMARY} n
WHERE NOT EXISTS (SELECT 1 FROM processed_rides p WHERE {SAME_ROUTE.format(a='p', b='n')})
"""

PAIRED = f"""
(SELECT p.pickup_borough, p.dropoff_borough,
        p.total_trips AS old_total_trips, n.total_trips AS new_total_trips,
        p.avg_trip_distance AS old_avg_trip_distance, n.avg_trip_distance AS new_avg_trip_distance,
        p.avg_trip_duration_minutes AS old_avg_trip_duration_minutes,
        n.avg_trip_duration_minutes AS new_avg_trip_duration_minutes,
        p.avg_fare_amount AS old_avg_fare_amount, n.avg_fare_amount AS new_avg_fare_amount,
        p.payment_methods AS old_payment_methods, n.payment_methods AS new_payment_methods,
        p.trip_status_summary AS old_trip_status_summary, n.trip_status_summary AS new_trip_status_summary,
        p.rate_type_summary AS old_rate_type_summary, n.rate_type_summary AS new_rate_type_summary,
        p.most_used_taxi_company AS old_most_used_taxi_company,
        n.most_used_taxi_company AS new_most_used_taxi_company,
        p.created_at AS old_created_at
 FROM processed_rides p JOIN {NEW_SUMMARY} n ON {SAME_ROUTE.format(a='p', b='n')})
"""

PAIR_COLUMNS = [
    "pickup_borough",
    "dropoff_borough",
    "old_total_trips",
    "new_total_trips",
    "old_avg_trip_distance",
    "new_avg_trip_distance",
    "old_avg_trip_duration_minutes",
    "new_avg_trip_duration_minutes",
    "old_avg_fare_amount",
    "new_avg_fare_amount",
    "old_payment_methods",
    "new_payment_methods",
    "old_created_at",
]


def pair_old_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored row beside the increment row of its route."""
    inc = Increment(spark, tables_dir)
    return merge.pair_old_new(inc.stored, inc.new_summary).select(*PAIR_COLUMNS)


PAIR_OLD_NEW_SQL = f"SELECT {', '.join(PAIR_COLUMNS)} FROM {PAIRED}"


def merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored plus new trip counts of each shared route."""
    inc = Increment(spark, tables_dir)
    return merge.merge_counts(merge.pair_old_new(inc.stored, inc.new_summary))


MERGE_COUNTS_SQL = f"""
SELECT pickup_borough, dropoff_borough, old_total_trips, new_total_trips AS new_trips,
       old_total_trips + new_total_trips AS total_trips
FROM {PAIRED}
"""


def merge_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and new rounded averages combined by trip counts, rounded again."""
    inc = Increment(spark, tables_dir)
    return merge.merge_averages(merge.pair_old_new(inc.stored, inc.new_summary))


def _merged_avg_sql(name: str, old: str = "old_", new: str = "new_") -> str:
    expr = (
        f"(({old}{name} * {old}total_trips + {new}{name} * {new}total_trips) "
        f"/ ({old}total_trips + {new}total_trips))"
    )
    return round_half_away(expr)


MERGE_AVERAGES_SQL = f"""
SELECT pickup_borough, dropoff_borough,
       {_merged_avg_sql('avg_trip_distance')} AS avg_trip_distance,
       {_merged_avg_sql('avg_trip_duration_minutes')} AS avg_trip_duration_minutes,
       {_merged_avg_sql('avg_fare_amount')} AS avg_fare_amount
FROM {PAIRED}
"""


def merge_label_lists(spark: SparkSession, tables_dir: str, distinct: bool = False) -> DataFrame:
    """Stored list, then new list (repeats kept unless ``distinct``)."""
    inc = Increment(spark, tables_dir)
    return merge.merge_label_lists(merge.pair_old_new(inc.stored, inc.new_summary), distinct)


MERGE_LABEL_LISTS_SQL = f"""
SELECT pickup_borough, dropoff_borough,
       concat_ws(', ', old_payment_methods, new_payment_methods) AS payment_methods,
       concat_ws(', ', old_trip_status_summary, new_trip_status_summary) AS trip_status_summary,
       concat_ws(', ', old_rate_type_summary, new_rate_type_summary) AS rate_type_summary
FROM {PAIRED}
"""


def merge_latest_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The increment's top company replaces the stored one on routes with new trips."""
    inc = Increment(spark, tables_dir)
    return merge.merge_latest_company(inc.stored, inc.new_summary)


MERGE_LATEST_COMPANY_SQL = f"""
SELECT p.pickup_borough, p.dropoff_borough,
       CASE WHEN n.total_trips IS NOT NULL THEN n.most_used_taxi_company
            ELSE p.most_used_taxi_company END AS most_used_taxi_company
FROM processed_rides p LEFT JOIN {NEW_SUMMARY} n ON {SAME_ROUTE.format(a='p', b='n')}
"""


def upsert_summary(spark: SparkSession, tables_dir: str, run_at: datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    """The increment folded into the stored summary with one full outer join."""
    inc = Increment(spark, tables_dir, run_at)
    return merge.upsert_summary(inc.stored, inc.new_summary, run_at)


def union_merge_parts(spark: SparkSession, tables_dir: str, run_at: datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    """The same fold built as untouched, brand-new and merged parts stacked.

    All three parts need the increment's summary, a row per route: it is
    computed once and checkpointed.
    """
    inc = Increment(spark, tables_dir, run_at)
    shared_dir(spark)  # names the checkpoint folder where the session has none yet
    return merge.union_merge_parts(inc.stored, inc.new_summary.checkpoint(), run_at)


UNION_MERGE_PARTS_SQL = f"""
SELECT p.* FROM processed_rides p
WHERE NOT EXISTS (SELECT 1 FROM {NEW_SUMMARY} n WHERE {SAME_ROUTE.format(a='p', b='n')})
UNION ALL
SELECT n.* FROM {NEW_SUMMARY} n
WHERE NOT EXISTS (SELECT 1 FROM processed_rides p WHERE {SAME_ROUTE.format(a='p', b='n')})
UNION ALL
SELECT pickup_borough, dropoff_borough, old_total_trips + new_total_trips AS total_trips,
       {_merged_avg_sql('avg_trip_distance')} AS avg_trip_distance,
       {_merged_avg_sql('avg_trip_duration_minutes')} AS avg_trip_duration_minutes,
       {_merged_avg_sql('avg_fare_amount')} AS avg_fare_amount,
       concat_ws(', ', old_payment_methods, new_payment_methods) AS payment_methods,
       new_most_used_taxi_company AS most_used_taxi_company,
       concat_ws(', ', old_trip_status_summary, new_trip_status_summary) AS trip_status_summary,
       concat_ws(', ', old_rate_type_summary, new_rate_type_summary) AS rate_type_summary,
       {RUN_AT} AS created_at
FROM {PAIRED}
"""
UPSERT_SUMMARY_SQL = UNION_MERGE_PARTS_SQL


def union_disjoint(spark: SparkSession, tables_dir: str, run_at: datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    """Stored rows and increment rows stacked without merging."""
    inc = Increment(spark, tables_dir, run_at)
    return merge.union_disjoint(inc.stored, inc.new_summary)


UNION_DISJOINT_SQL = f"SELECT * FROM processed_rides UNION ALL SELECT * FROM {NEW_SUMMARY}"


def distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct routes named in the stored summary."""
    return merge.route_keys(read_summary(spark, table_path(tables_dir, "processed_rides")))


DISTINCT_ROUTES_SQL = "SELECT DISTINCT pickup_borough, dropoff_borough FROM processed_rides"


def stamp_processed(spark: SparkSession, tables_dir: str, run_at: datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    """Each route's stamp after a run: the run time if it got new trips."""
    inc = Increment(spark, tables_dir, run_at)
    return merge.stamp_processed(inc.stored, inc.new_routes, run_at)


STAMP_PROCESSED_SQL = f"""
WITH routes AS (
  SELECT pickup_borough, dropoff_borough, created_at, FALSE AS is_new FROM processed_rides
  UNION ALL
  SELECT DISTINCT pickup_borough, dropoff_borough, NULL, TRUE FROM {NEW_DONE}
)
SELECT pickup_borough, dropoff_borough,
       CASE WHEN bool_or(is_new) THEN {RUN_AT} ELSE max(created_at) END AS created_at
FROM routes GROUP BY pickup_borough, dropoff_borough
"""


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trips, new trips, new completed trips, overlapping and output routes."""
    inc = Increment(spark, tables_dir)
    return merge.run_metrics(inc.trips, inc.stored, inc.mark)


RUN_METRICS_SQL = f"""
WITH old_routes AS (SELECT DISTINCT pickup_borough, dropoff_borough FROM processed_rides),
     new_routes AS (SELECT DISTINCT pickup_borough, dropoff_borough FROM {NEW_DONE}),
     both_sides AS (SELECT * FROM old_routes INTERSECT SELECT * FROM new_routes),
     either_side AS (SELECT * FROM old_routes UNION SELECT * FROM new_routes)
SELECT (SELECT count(*) FROM taxi_rides) AS total_trips,
       (SELECT count(*) FROM {INCREMENT}) AS new_trips,
       (SELECT count(*) FROM {NEW_DONE}) AS new_completed_trips,
       (SELECT count(*) FROM both_sides) AS overlapping_routes,
       (SELECT count(*) FROM either_side) AS output_routes
"""


def repair_summary_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the append-polluted stored summary by one current row per route.

    The table is adopted as a store's first snapshot and the repaired rows
    are committed as the next one, which is read back.
    """
    store = refresh.summary_store(spark, new_work_dir(spark, "repaired-summary"))
    facts = refresh.adopt_summary(store, table_path(tables_dir, "processed_rides"))
    store.commit(merge.latest_rows(store.read()), {"mark": facts.get("mark")})
    return store.read()


LATEST_STORED_ROWS = """
(SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY pickup_borough, dropoff_borough
    ORDER BY created_at DESC, total_trips DESC,
             avg_trip_distance ASC NULLS LAST, avg_trip_duration_minutes ASC NULLS LAST,
             avg_fare_amount ASC NULLS LAST, payment_methods ASC NULLS LAST,
             most_used_taxi_company ASC NULLS LAST, trip_status_summary ASC NULLS LAST,
             rate_type_summary ASC NULLS LAST) AS rk
  FROM processed_rides) WHERE rk = 1)
"""
REPAIR_SUMMARY_HISTORY_SQL = f"SELECT * FROM {LATEST_STORED_ROWS}"


def scan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored summary, 11 columns; a missing one reads as empty."""
    return read_summary(spark, table_path(tables_dir, "processed_rides"))


SCAN_SUMMARY_SQL = "SELECT * FROM processed_rides"
