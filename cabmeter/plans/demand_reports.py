"""Where and when cabs are needed, and what trips there cost."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.functions.numeric import parse_number
from cabmeter.functions.pricing import MICROS_PER_DAY, RATE_CARD, TAX_RATE
from cabmeter.operators import merge, planning, timeline
from cabmeter.operators.audits import dedupe_trips
from cabmeter.operators.filters import completed_trips, mark_literal, stored_mark
from cabmeter.operators.route_summary import summarize_routes, utc_date
from cabmeter.plans.increment_reports import LATEST_STORED_ROWS
from cabmeter.plans.sql_parts import FARE_DOUBLE, SAME_ROUTE, summary_select
from cabmeter.schemas import ROUTE, TRIP_COLUMNS
from cabmeter.session import new_work_dir
from cabmeter.sources.store import SnapshotStore
from cabmeter.sources.tables import read_requests, read_summary, read_trips, table_path


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, table_path(tables_dir, "taxi_rides"))


def fleet_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cabs each borough needs: most trips under way at once, per hour."""
    return timeline.fleet_demand(_trips(spark, tables_dir))


_HOUR = "3600000000"
FLEET_DEMAND_SQL = f"""
WITH t AS (SELECT DISTINCT {', '.join(TRIP_COLUMNS)} FROM taxi_rides
           WHERE trip_status = 'completed' AND dropoff_datetime > pickup_datetime),
e AS (SELECT pickup_borough, epoch_us(pickup_datetime) AS ts, 1 AS d FROM t
      UNION ALL SELECT pickup_borough, epoch_us(dropoff_datetime), -1 FROM t),
m AS (SELECT pickup_borough, ts, sum(d) AS d FROM e GROUP BY ALL),
l AS (SELECT pickup_borough, ts, sum(d) OVER w AS n, lead(ts) OVER w AS until FROM m
      WINDOW w AS (PARTITION BY pickup_borough ORDER BY ts)),
h AS (SELECT *, unnest(range(ts - ts % {_HOUR}, until, {_HOUR})) AS hour FROM l WHERE n > 0)
SELECT pickup_borough, make_timestamptz(hour) AS hour_start, CAST(max(n) AS BIGINT) AS peak_trips,
       CAST(sum(n * (least(until, hour + {_HOUR}) - greatest(ts, hour))) AS DOUBLE) / {_HOUR} AS trip_hours
FROM h GROUP BY ALL
"""


def quote_ride_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected fare and minutes of each request, from earlier trips between its zones."""
    return timeline.quote_requests(read_requests(spark, table_path(tables_dir, "ride_requests")), _trips(spark, tables_dir))


QUOTE_RIDE_REQUESTS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (trip_id) *, {FARE_DOUBLE} AS fare FROM taxi_rides WHERE trip_status = 'completed')
SELECT request_id, count(t.trip_id) AS past_trips, avg(fare) AS expected_fare,
       CAST(sum(trip_duration_minutes) AS DOUBLE) / count(trip_duration_minutes) AS expected_minutes
FROM ride_requests r LEFT JOIN t
  ON r.pickup_zone = t.pickup_zone AND r.dropoff_zone = t.dropoff_zone AND t.created_at < r.requested_at
GROUP BY request_id
"""


def zone_pair_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed trips per pair of pickup and dropoff zone, and whether both are hotspots.

    Trips are counted per pair before the lookup, so a busy pair is one row there.
    """
    done = completed_trips(_trips(spark, tables_dir))
    zones = ["pickup_zone", "dropoff_zone"]
    pairs = done.groupBy(*zones).agg(F.count("*").alias("total_trips"))
    spots = spark.read.parquet(table_path(tables_dir, "hotspots")).select("zone").distinct()
    for zone in zones:
        pairs = pairs.join(spots.select(F.col("zone").alias(f"known_{zone}")), F.col(zone) == F.col(f"known_{zone}"), "left")
    hotspot_pair = F.col("known_pickup_zone").isNotNull() & F.col("known_dropoff_zone").isNotNull()
    return pairs.select(*zones, "total_trips", (F.col("total_trips") / F.lit(done.count())).alias("trip_share"), hotspot_pair.alias("hotspot_pair"))


ZONE_PAIR_DEMAND_SQL = """
SELECT pickup_zone, dropoff_zone, count(*) AS total_trips,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM taxi_rides WHERE trip_status = 'completed') AS trip_share,
       coalesce(pickup_zone IN (SELECT zone FROM hotspots), FALSE)
         AND coalesce(dropoff_zone IN (SELECT zone FROM hotspots), FALSE) AS hotspot_pair
FROM taxi_rides WHERE trip_status = 'completed' GROUP BY pickup_zone, dropoff_zone
"""


def company_fare_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each company took per day: metered fares, tips and the tax owed.

    A fare is (metered + tip) with tax on both, so the tip is what is left of
    the fare without tax once the metered part is taken off.
    """
    base, per_mile, per_minute, _ = RATE_CARD["standard"]
    peak, airport = RATE_CARD["peak_hours"], RATE_CARD["airport"]
    at_peak = F.col("rate_type") == "peak_hours"
    metered = (
        F.lit(base) + F.col("trip_distance") * F.when(at_peak, peak[1]).otherwise(per_mile)
        + F.col("trip_duration_minutes") * F.when(at_peak, peak[2]).otherwise(per_minute)
        + F.when(F.col("rate_type") == "airport", airport[3]).otherwise(0.0)
    )
    trips = dedupe_trips(completed_trips(_trips(spark, tables_dir))).select(
        "taxi_company", utc_date(F.col("pickup_datetime")).alias("pickup_day"), parse_number(F.col("fare_amount")).alias("fare"),
        F.when(F.col("rate_type").isNotNull(), metered).alias("metered"),
    )
    whole = F.col("fare").isNotNull() & F.col("metered").isNotNull()
    before_tax = F.col("fare") / (1 + TAX_RATE)
    sums = {"fares": F.col("fare"), "metered_fares": F.col("metered"), "tips": before_tax - F.col("metered"), "taxes": F.col("fare") - before_tax}
    return trips.groupBy("taxi_company", "pickup_day").agg(
        F.count("*").alias("trips"), F.count_if(~whole).alias("unsplit_trips"), *[F.sum(F.when(whole, value)).alias(name) for name, value in sums.items()]
    )


COMPANY_FARE_STATEMENT_SQL = f"""
WITH t AS (SELECT DISTINCT {', '.join(TRIP_COLUMNS)} FROM taxi_rides WHERE trip_status = 'completed'),
p AS (SELECT taxi_company, CAST(pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS pickup_day, {FARE_DOUBLE} AS fare,
        CASE WHEN rate_type IS NOT NULL THEN 2.5::DOUBLE
          + trip_distance * CASE WHEN rate_type = 'peak_hours' THEN 3::DOUBLE ELSE 2.5::DOUBLE END
          + trip_duration_minutes * CASE WHEN rate_type = 'peak_hours' THEN 0.75::DOUBLE ELSE 0.5::DOUBLE END
          + CASE WHEN rate_type = 'airport' THEN 4.5::DOUBLE ELSE 0::DOUBLE END END AS metered FROM t),
s AS (SELECT *, fare IS NOT NULL AND metered IS NOT NULL AS whole FROM p)
SELECT taxi_company, pickup_day, count(*) AS trips, count(*) FILTER (NOT whole) AS unsplit_trips,
       sum(fare) FILTER (whole) AS fares, sum(metered) FILTER (whole) AS metered_fares,
       sum(fare / 1.08::DOUBLE - metered) FILTER (whole) AS tips, sum(fare - fare / 1.08::DOUBLE) FILTER (whole) AS taxes
FROM s GROUP BY ALL
"""

_AVERAGES = ["avg_trip_distance", "avg_trip_duration_minutes", "avg_fare_amount"]


def reconcile_route_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored summary beside the trips it should cover, route by route.

    The trips are those stored up to the summary's newest stamp.
    """
    stored = read_summary(spark, table_path(tables_dir, "processed_rides"))
    mark = stored_mark(stored)
    covered = _trips(spark, tables_dir)
    covered = covered.where("false") if mark is None else covered.where(F.col("created_at") <= mark_literal(mark))
    rows = stored.groupBy(*ROUTE).agg(F.count("*").alias("stored_rows"))
    kept = merge.latest_rows(stored).select(*[F.col(c).alias(f"kept_{c}") for c in [*ROUTE, "total_trips", *_AVERAGES]])
    same = lambda prefix: F.col(ROUTE[0]).eqNullSafe(F.col(prefix + ROUTE[0])) & F.col(ROUTE[1]).eqNullSafe(F.col(prefix + ROUTE[1]))
    left = rows.join(kept, same("kept_")).withColumn("is_stored", F.lit(True))
    right = summarize_routes(covered).select(*[F.col(c).alias(f"actual_{c}") for c in [*ROUTE, "total_trips", *_AVERAGES]]).withColumn("is_actual", F.lit(True))
    both = left.join(right, same("actual_"), "full")
    count = lambda column: F.coalesce(column, F.lit(0).cast("long"))
    equal = count(F.col("kept_total_trips")) == count(F.col("actual_total_trips"))
    for average in _AVERAGES:
        equal &= F.col(f"kept_{average}").eqNullSafe(F.col(f"actual_{average}"))
    return both.select(
        *[F.when(F.col("is_stored"), F.col(c)).otherwise(F.col(f"actual_{c}")).alias(c) for c in ROUTE],
        count(F.col("stored_rows")).alias("stored_rows"), count(F.col("kept_total_trips")).alias("stored_trips"), count(F.col("actual_total_trips")).alias("actual_trips"),
        *[F.col(f"{side}_{a}").alias(f"{name}_{a}") for a in _AVERAGES for side, name in (("kept", "stored"), ("actual", "actual"))], equal.alias("agrees"),
    )


_SIDES = ", ".join(f"s.{a} AS stored_{a}, a.{a} AS actual_{a}" for a in _AVERAGES)
RECONCILE_ROUTE_SUMMARY_SQL = f"""
WITH s AS (SELECT o.*, n FROM {LATEST_STORED_ROWS} o
           JOIN (SELECT pickup_borough, dropoff_borough, count(*) AS n FROM processed_rides GROUP BY ALL) c ON {SAME_ROUTE.format(a='o', b='c')}),
a AS ({summary_select("(SELECT * FROM taxi_rides WHERE created_at <= (SELECT max(created_at) FROM processed_rides))")})
SELECT CASE WHEN s.n IS NULL THEN a.pickup_borough ELSE s.pickup_borough END AS pickup_borough,
       CASE WHEN s.n IS NULL THEN a.dropoff_borough ELSE s.dropoff_borough END AS dropoff_borough,
       coalesce(s.n, 0) AS stored_rows, coalesce(s.total_trips, 0) AS stored_trips, coalesce(a.total_trips, 0) AS actual_trips, {_SIDES},
       coalesce(s.total_trips, 0) = coalesce(a.total_trips, 0)
         AND {' AND '.join(f's.{a} IS NOT DISTINCT FROM a.{a}' for a in _AVERAGES)} AS agrees
FROM s FULL JOIN a ON {SAME_ROUTE.format(a='s', b='a')}
"""


def find_pickup_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where pickups cluster, whatever the hand-written hotspot table says."""
    return planning.pickup_hotspots(_trips(spark, tables_dir))


_CELL = "CAST(floor(round_even({axis} * 1000000, 0) / 1000) AS BIGINT)"
FIND_PICKUP_HOTSPOTS_SQL = f"""
WITH RECURSIVE t AS (
  SELECT DISTINCT ON (trip_id) pickup_zone, pickup_borough, round_even(pickup_latitude * 1000000, 0) AS lat, round_even(pickup_longitude * 1000000, 0) AS lon,
         {_CELL.format(axis='pickup_latitude')} AS y, {_CELL.format(axis='pickup_longitude')} AS x
  FROM taxi_rides WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL),
dense AS (SELECT y, x FROM t GROUP BY y, x HAVING count(*) * 1000 >= (SELECT count(*) FROM t)),
reach AS (SELECT y, x, y AS fy, x AS fx FROM dense
          UNION SELECT d.y, d.x, r.fy, r.fx FROM reach r JOIN dense d ON abs(d.y - r.y) <= 1 AND abs(d.x - r.x) <= 1),
spot AS (SELECT y, x, min((fy, fx)) AS s FROM reach GROUP BY y, x),
p AS (SELECT s, t.* FROM t JOIN spot USING (y, x)),
zones AS (SELECT s, pickup_zone, row_number() OVER (PARTITION BY s ORDER BY count(*) DESC, pickup_zone) AS rk FROM p WHERE pickup_zone IS NOT NULL GROUP BY s, pickup_zone),
boroughs AS (SELECT s, pickup_borough, row_number() OVER (PARTITION BY s ORDER BY count(*) DESC, pickup_borough) AS rk FROM p WHERE pickup_borough IS NOT NULL GROUP BY s, pickup_borough),
g AS (SELECT s, count(*) AS trips, sum(lat) / count(*) / 1000000 AS latitude, sum(lon) / count(*) / 1000000 AS longitude FROM p GROUP BY s)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, g.s) AS INTEGER) AS rank, pickup_zone AS zone, pickup_borough AS borough, latitude, longitude, trips,
       CAST(trips AS DOUBLE) / (SELECT count(*) FROM t) AS weight
FROM g LEFT JOIN zones z ON z.s = g.s AND z.rk = 1 LEFT JOIN boroughs b ON b.s = g.s AND b.rk = 1
"""

FORECAST_SCHEMA = T.StructType([T.StructField("borough", T.StringType()), T.StructField("hour_start", T.TimestampType()), T.StructField("expected_trips", T.DoubleType())])


def forecast_ride_demand(spark: SparkSession, tables_dir: str, start: datetime | None = None) -> DataFrame:
    """Expected pickups per borough and hour of the coming week.

    The forecast is committed together with its error on the last seven days,
    which it did not learn from.  It begins at ``start`` (a UTC midnight), by
    default the first one after the newest stored trip.
    """
    trips, boroughs = _trips(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "borough_bounds"))
    newest = (stored_mark(trips) or 0) if start is None else int(start.replace(tzinfo=start.tzinfo or timezone.utc).timestamp() * 1_000_000) - 1
    begin = (newest // MICROS_PER_DAY + 1) * MICROS_PER_DAY
    error = planning.forecast_error(trips.where(F.unix_micros("created_at") < begin), boroughs, begin - planning.FORECAST_DAYS * MICROS_PER_DAY)
    store = SnapshotStore(spark, new_work_dir(spark, "forecast"), FORECAST_SCHEMA)
    return store.read(store.commit(planning.forecast_pickups(trips, boroughs, begin), {"mean_absolute_error": error}))
