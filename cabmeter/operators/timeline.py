"""Running totals in time order, and the two reports that rest on them.

A key with very many rows must not be summed by one task.  Rows are summed
within minutes, minutes within hours and hours within the key, so a task
only ever holds one minute of one key, and the later steps see one row per
minute or hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.numeric import parse_number
from cabmeter.operators.audits import dedupe_trips
from cabmeter.operators.filters import completed_trips

MINUTE, HOUR = 60_000_000, 3_600_000_000  # microseconds


def _start(width: int) -> str:
    """SQL for the start of the stretch of ``width`` microseconds that ``at`` lies in, before 1970 too."""
    return f"at - pmod(at, {width}L)"


def with_running_totals(rows: DataFrame, keys: list[str], values: list[str], order: list[str]) -> DataFrame:
    """Replace ``values`` by their running totals over each key.

    ``at`` holds the time in microseconds; rows of one time follow ``order``.
    NULL keys count as equal, NULL values as zero.
    """
    # In a struct, NULL keys are equal in joins too, so the join needs no other partitioning than the windows.
    known = rows.withColumns({"_key": F.struct(*keys), "_minute": F.expr(_start(MINUTE))} | {v: F.coalesce(v, F.lit(0)) for v in values})
    inside = Window.partitionBy("_key", "_minute").orderBy("at", *order).rowsBetween(Window.unboundedPreceding, 0)
    own = known.withColumns({v: F.sum(v).over(inside) for v in values})

    minutes = known.groupBy("_key", "_minute").agg(*[F.sum(v).alias(v) for v in values]).withColumn("at", F.col("_minute")).withColumn("_hour", F.expr(_start(HOUR)))
    hours = minutes.groupBy("_key", "_hour").agg(*[F.sum(v).alias(v) for v in values])
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    by_hour, by_minute = earlier(Window.partitionBy("_key").orderBy("_hour")), earlier(Window.partitionBy("_key", "_hour").orderBy("_minute"))
    hours = hours.select("_key", "_hour", *[F.coalesce(F.sum(v).over(by_hour), F.lit(0)).alias(f"{v}_hours") for v in values])
    minutes = minutes.select("_key", "_hour", "_minute", *[F.coalesce(F.sum(v).over(by_minute), F.lit(0)).alias(f"{v}_minutes") for v in values])
    before = minutes.join(hours, ["_key", "_hour"]).select("_key", "_minute", *[(F.col(f"{v}_minutes") + F.col(f"{v}_hours")).alias(f"{v}_before") for v in values])
    return own.join(before, ["_key", "_minute"]).select(*[(F.col(c) + F.col(f"{c}_before")).alias(c) if c in values else F.col(c) for c in rows.columns])


def fleet_demand(trips: DataFrame) -> DataFrame:
    """The most trips under way at once, and the hours driven, per pickup borough and clock hour.

    A trip runs from its pickup to just before its dropoff.  Each trip adds
    one at its start and takes one away at its end; the running total is the
    number of cabs in use, and it can only peak at one of these moments or at
    the start of an hour.
    """
    known = dedupe_trips(completed_trips(trips)).where("dropoff_datetime > pickup_datetime")
    ends = F.explode(F.array(
        F.struct(F.unix_micros("pickup_datetime").alias("at"), F.lit(1).cast("long").alias("cabs")),
        F.struct(F.unix_micros("dropoff_datetime").alias("at"), F.lit(-1).cast("long").alias("cabs")),
    ))
    moments = known.select("pickup_borough", ends.alias("end")).groupBy("pickup_borough", F.col("end.at").alias("at")).agg(F.sum("end.cabs").alias("cabs"))
    moments = moments.withColumn("change", F.col("cabs"))
    level = with_running_totals(moments, ["pickup_borough"], ["cabs"], []).withColumn("hour", F.expr(_start(HOUR)))

    # Within the hour: the highest level, and the time driven as if nothing ran before; then what was running when it began.
    hours = level.groupBy("pickup_borough", "hour").agg(
        F.max("cabs").alias("peak"), F.min("at").alias("first"), F.max_by("cabs", "at").alias("left"),
        F.min_by(F.col("cabs") - F.col("change"), "at").alias("found"), F.sum(F.col("change") * (F.col("hour") + HOUR - F.col("at")).cast("decimal(38,0)")).alias("driven"),
    )
    peak = F.greatest("peak", F.when(F.col("first") > F.col("hour"), F.col("found")))
    busy = hours.select("pickup_borough", "hour", peak.alias("peak"), (F.col("driven") + F.col("found") * F.lit(HOUR)).alias("driven"))
    # Hours without a start or an end, in which trips run on.
    after = F.lead("hour").over(Window.partitionBy("pickup_borough").orderBy("hour"))
    gaps = hours.withColumn("next", after).where(f"left > 0 and next > hour + {HOUR}L")
    quiet = gaps.select("pickup_borough", F.explode(F.expr(f"sequence(hour + {HOUR}L, next - {HOUR}L, {HOUR}L)")).alias("hour"), F.col("left").alias("peak"), (F.col("left") * F.lit(HOUR)).cast("decimal(38,0)").alias("driven"))
    return busy.unionByName(quiet).where("driven > 0").select(
        "pickup_borough", F.timestamp_micros("hour").alias("hour_start"), F.col("peak").alias("peak_trips"), (F.col("driven").cast("double") / HOUR).alias("trip_hours")
    )


def quote_requests(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """What earlier trips between the same zones cost and how long they took, per request.

    Completed trips stored before the request count, copies of a trip once.
    A request with an unknown zone has no earlier trips.
    """
    zones = ["pickup_zone", "dropoff_zone"]
    past = completed_trips(trips).where(" and ".join(f"{z} is not null" for z in zones)).dropDuplicates(["trip_id"])
    past = past.select(*zones, F.unix_micros("created_at").alias("at"), parse_number(F.col("fare_amount")).alias("fare"), F.col("trip_duration_minutes").cast("long").alias("minutes"))
    summed = past.groupBy(*zones, "at").agg(
        F.count("*").alias("trips"), F.sum("fare").alias("fares"), F.count("fare").alias("fares_n"), F.sum("minutes").alias("minutes"), F.count("minutes").alias("minutes_n")
    )
    values = ["trips", "fares", "fares_n", "minutes", "minutes_n"]
    asked = requests.select(*zones, F.unix_micros("requested_at").alias("at"), "request_id")
    # A request comes before the trips of its own moment.
    both = summed.withColumn("request_id", F.lit(None).cast("long")).withColumn("is_trip", F.lit(True)).unionByName(asked.withColumn("is_trip", F.lit(False)), allowMissingColumns=True)
    quoted = with_running_totals(both, zones, values, ["is_trip"]).where("not is_trip")
    return quoted.select(
        "request_id", F.col("trips").alias("past_trips"),
        F.when(F.col("fares_n") > 0, F.col("fares") / F.col("fares_n")).alias("expected_fare"),
        F.when(F.col("minutes_n") > 0, F.col("minutes") / F.col("minutes_n")).alias("expected_minutes"),
    )
