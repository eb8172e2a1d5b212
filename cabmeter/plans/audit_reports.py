"""Audits and cleaning jobs over ``taxi_rides``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.operators import audits
from cabmeter.plans.sql_parts import FARE_DOUBLE, FARE_TEXT, round_half_away
from cabmeter.schemas import STORED_TRIP_SCHEMA, TRIP_COLUMNS
from cabmeter.session import new_work_dir
from cabmeter.sources.store import SnapshotStore, VersionLog
from cabmeter.sources.tables import read_trips, table_path


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, table_path(tables_dir, "taxi_rides"))


def fare_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Is each stored fare between the metered fare with no tip and with the
    highest tip, tax included?"""
    return audits.fare_audit(_trips(spark, tables_dir))


def rate_type_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does each stored rate type follow airport, then peak hour, then standard?"""
    return audits.rate_type_audit(_trips(spark, tables_dir))


def trip_measure_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do stored distance, duration and dropoff time agree with the rules?"""
    return audits.trip_measure_audit(_trips(spark, tables_dir))


def validate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route every stored row to the clean table or to quarantine with the
    first rule it fails, and return what both tables hold.

    Both tables are written in one pass, as the two ``valid=`` partitions
    of one output folder.
    """
    bounds = spark.read.parquet(table_path(tables_dir, "borough_bounds")).select("borough")
    checked = audits.validate_trips(_trips(spark, tables_dir), bounds)
    out = new_work_dir(spark, "validated")
    checked.write.partitionBy("valid").parquet(out)
    return read_validated(spark, out).select("trip_id", "created_at", "valid", "reason")


VALIDATED_SCHEMA = T.StructType(
    STORED_TRIP_SCHEMA.fields
    + [T.StructField("reason", T.StringType()), T.StructField("valid", T.BooleanType())]
)


def read_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Both outcome tables of a validation run; ``valid=true`` is the clean
    trip table and ``valid=false`` the quarantine (either may be empty)."""
    return spark.read.schema(VALIDATED_SCHEMA).parquet(folder)


def dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the trip table without repeats (exact copies and retried
    inserts) and return it: the lowest id of each trip survives."""
    store = SnapshotStore(spark, new_work_dir(spark, "deduped"), STORED_TRIP_SCHEMA)
    info = store.commit(audits.dedupe_trips(_trips(spark, tables_dir)))
    return store.read(info)


QUARANTINE_SCHEMA = T.StructType([*STORED_TRIP_SCHEMA.fields, T.StructField("reason", T.StringType())])


class RepairedTrips(VersionLog):
    """A repaired trip table, the rows that could not be repaired, and the
    counts of the run, committed together: a run that fails leaves neither."""

    def commit(self, trips: DataFrame, boroughs: DataFrame, hotspots: DataFrame) -> dict:
        """Repair ``trips``; returns the counts and where both tables are."""
        checked = audits.check_repairs(trips, boroughs, hotspots)
        name = uuid.uuid4().hex
        tables = {"repaired": f"data/{name}/repaired", "quarantine": f"data/{name}/quarantine"}
        audits.repaired_trips(checked).write.parquet(f"{self.root}/{tables['repaired']}")
        checked.where("reason is not null").select(*QUARANTINE_SCHEMA.fieldNames()).write.parquet(f"{self.root}/{tables['quarantine']}")
        usable = F.col("reason").isNull()
        counts = checked.agg(
            F.count("*").alias("rows_read"), F.count_if(usable & F.col("changed")).alias("rows_repaired"), F.count_if(~usable).alias("rows_quarantined")
        ).first().asDict()
        kept = self.spark.read.schema(STORED_TRIP_SCHEMA).parquet(f"{self.root}/{tables['repaired']}").count()
        return self.commit_facts(tables | counts | {"rows_dropped": counts["rows_read"] - counts["rows_quarantined"] - kept})

    def read(self, table: str = "repaired") -> DataFrame:
        """The ``repaired`` or the ``quarantine`` table of the newest run."""
        schema = STORED_TRIP_SCHEMA if table == "repaired" else QUARANTINE_SCHEMA
        return self.spark.read.schema(schema).parquet(f"{self.root}/{self.latest()[table]}")


def repair_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the trip table with misspelt values repaired and repeats dropped,
    beside the rows that cannot be repaired, and return the repaired table."""
    lookups = [spark.read.parquet(table_path(tables_dir, name)) for name in ("borough_bounds", "hotspots")]
    store = RepairedTrips(spark, new_work_dir(spark, "repaired-trips"))
    store.commit(_trips(spark, tables_dir), *lookups)
    return store.read()


# Check SQL (DuckDB).
_HOUR = (
    "CAST((((epoch_us(pickup_datetime) % 86400000000) + 86400000000) % 86400000000)"
    " // 3600000000 AS INTEGER)"
)
_AIRPORT = "(coalesce(contains(pickup_zone, 'Airport'), FALSE) OR coalesce(contains(dropoff_zone, 'Airport'), FALSE))"
_RATE = (
    f"CASE WHEN {_AIRPORT} THEN 'airport' WHEN {_HOUR} IN (7, 8, 9, 17, 18, 19) THEN 'peak_hours' "
    f"WHEN {_HOUR} IS NOT NULL THEN 'standard' END"
)
_METERED = """
    CAST(2.5 AS DOUBLE)
      + trip_distance * CASE rate WHEN 'peak_hours' THEN CAST(3.0 AS DOUBLE) WHEN 'standard' THEN CAST(2.5 AS DOUBLE)
                                  WHEN 'airport' THEN CAST(2.5 AS DOUBLE) END
      + trip_duration_minutes * CASE rate WHEN 'peak_hours' THEN CAST(0.75 AS DOUBLE)
                                          WHEN 'standard' THEN CAST(0.5 AS DOUBLE)
                                          WHEN 'airport' THEN CAST(0.5 AS DOUBLE) END
      + CASE rate WHEN 'airport' THEN CAST(4.5 AS DOUBLE) WHEN 'standard' THEN CAST(0 AS DOUBLE)
                  WHEN 'peak_hours' THEN CAST(0 AS DOUBLE) END"""

FARE_AUDIT_SQL = f"""
WITH r AS (SELECT *, {_RATE} AS rate FROM taxi_rides),
m AS (SELECT trip_id, {_METERED} AS metered_fare, {FARE_DOUBLE} AS fare FROM r),
b AS (SELECT trip_id, metered_fare,
             {round_half_away('metered_fare * CAST(1.08 AS DOUBLE)')} AS min_fare,
             {round_half_away('metered_fare * CAST(1.25 AS DOUBLE) * CAST(1.08 AS DOUBLE)')} AS max_fare,
             fare FROM m)
SELECT DISTINCT trip_id, metered_fare, min_fare, max_fare, fare,
       CASE WHEN fare IS NOT NULL AND metered_fare IS NOT NULL THEN min_fare <= fare AND fare <= max_fare END
         AS in_range
FROM b
"""

RATE_TYPE_AUDIT_SQL = f"""
SELECT DISTINCT trip_id, {_RATE} AS expected_rate_type, rate_type AS stored_rate_type,
       coalesce(({_RATE}) = rate_type, FALSE) AS matches
FROM taxi_rides
"""

_RAW_MILES = (
    "((abs(pickup_latitude - dropoff_latitude) + abs(pickup_longitude - dropoff_longitude))"
    " * CAST(69 AS DOUBLE))"
)
_ROUNDED = round_half_away(_RAW_MILES)
TRIP_MEASURE_AUDIT_SQL = f"""
WITH a AS (
  SELECT *, CASE WHEN {_ROUNDED} < 0.1 THEN CAST(0.1 AS DOUBLE) ELSE {_ROUNDED} END AS expected_distance,
         CAST(CASE WHEN floor(trip_distance * CAST(1.6 AS DOUBLE)) < 5 THEN 5
                   ELSE floor(trip_distance * CAST(1.6 AS DOUBLE)) END AS INTEGER) AS min_duration,
         CAST(CASE WHEN floor(trip_distance * CAST(16 AS DOUBLE)) < 5 THEN 5
                   ELSE floor(trip_distance * CAST(16 AS DOUBLE)) END AS INTEGER) AS max_duration
  FROM taxi_rides
)
SELECT DISTINCT trip_id, expected_distance,
       abs(trip_distance - expected_distance) <= CAST(0.005 AS DOUBLE) AS distance_matches,
       min_duration, max_duration,
       min_duration <= trip_duration_minutes AND trip_duration_minutes <= max_duration AS duration_in_range,
       dropoff_datetime = pickup_datetime + to_minutes(trip_duration_minutes) AS dropoff_matches
FROM a
"""

VALIDATE_TRIPS_SQL = f"""
SELECT trip_id, created_at, reason IS NULL AS valid, reason FROM (
  SELECT trip_id, created_at,
    CASE WHEN NOT coalesce(trip_status IN ('completed', 'cancelled'), FALSE) THEN 'bad_status'
         WHEN ({FARE_TEXT}) IS NULL THEN 'bad_fare'
         WHEN NOT coalesce(pickup_borough IN (SELECT borough FROM borough_bounds), FALSE)
           OR NOT coalesce(dropoff_borough IN (SELECT borough FROM borough_bounds), FALSE) THEN 'unknown_borough'
         WHEN pickup_datetime IS NULL OR trip_distance IS NULL OR trip_duration_minutes IS NULL
           OR payment_method IS NULL OR taxi_company IS NULL OR rate_type IS NULL THEN 'missing_field'
    END AS reason
  FROM taxi_rides)
"""

DEDUPE_TRIPS_SQL = f"""
SELECT * FROM taxi_rides
QUALIFY row_number() OVER (PARTITION BY {', '.join(TRIP_COLUMNS)} ORDER BY trip_id) = 1
"""


_SPELLINGS = "(SELECT lower({name}) AS l, min({name}) AS name FROM {table} GROUP BY 1)"
_BOROUGHS, _ZONES = _SPELLINGS.format(name="borough", table="borough_bounds"), _SPELLINGS.format(name="zone", table="hotspots")
_FIXED_FARE = FARE_TEXT.replace("fare_amount", "fixed_fare")
REPAIR_TRIPS_SQL = f"""
WITH f AS (
  SELECT t.* REPLACE (lower(trim(trip_status)) AS trip_status, pb.name AS pickup_borough, db.name AS dropoff_borough,
                      coalesce(pz.name, trim(pickup_zone)) AS pickup_zone, coalesce(dz.name, trim(dropoff_zone)) AS dropoff_zone),
         regexp_replace(trim(fare_amount), '^[$]', '') AS fixed_fare
  FROM taxi_rides t
  LEFT JOIN {_BOROUGHS} pb ON lower(trim(pickup_borough)) = pb.l LEFT JOIN {_BOROUGHS} db ON lower(trim(dropoff_borough)) = db.l
  LEFT JOIN {_ZONES} pz ON lower(trim(pickup_zone)) = pz.l LEFT JOIN {_ZONES} dz ON lower(trim(dropoff_zone)) = dz.l),
u AS (SELECT * EXCLUDE (fixed_fare) REPLACE (fixed_fare AS fare_amount) FROM f
      WHERE trip_status IN ('completed', 'cancelled') AND pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL
        AND ({_FIXED_FARE}) IS NOT NULL AND fixed_fare = trim(fixed_fare))
SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY {', '.join(TRIP_COLUMNS)} ORDER BY trip_id) = 1
"""


def hotspot_pickup_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per hotspot zone against the zone's configured probability."""
    hotspots = spark.read.parquet(table_path(tables_dir, "hotspots"))
    return audits.hotspot_pickup_share(_trips(spark, tables_dir), hotspots)


HOTSPOT_PICKUP_SHARE_SQL = """
WITH spots AS (SELECT zone, borough, weight / sum(weight) OVER () AS probability FROM hotspots),
c AS (
  SELECT s.zone, s.borough, s.probability, count(t.pickup_zone) AS pickups
  FROM spots s LEFT JOIN taxi_rides t ON t.pickup_zone = s.zone GROUP BY ALL
)
SELECT zone, borough, pickups, CAST(pickups AS DOUBLE) / sum(pickups) OVER () AS share, probability,
       (CAST(pickups AS DOUBLE) / sum(pickups) OVER () - probability)
         / sqrt(probability * (1 - probability) / sum(pickups) OVER ()) AS z_score
FROM c
"""


def late_commit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose ingestion stamp is earlier than that of a lower trip id,
    and by how many seconds: the size of safety lag a refresh run needs."""
    return audits.late_commits(_trips(spark, tables_dir))


LATE_COMMIT_REPORT_SQL = """
WITH t AS (SELECT DISTINCT trip_id, created_at FROM taxi_rides),
w AS (
  SELECT trip_id, created_at,
         max(created_at) OVER (ORDER BY trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM t
)
SELECT trip_id, created_at, prior AS earlier_max_created_at,
       CAST(epoch_us(prior) - epoch_us(created_at) AS DOUBLE) / CAST(1000000 AS DOUBLE) AS lag_seconds
FROM w WHERE created_at < prior
"""
