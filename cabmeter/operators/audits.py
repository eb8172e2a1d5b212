"""Checks over stored trips: recompute what the pricing rules say and
compare with what was stored, validate raw rows, and remove repeats.

The per-trip checks are narrow projections; one row per trip is taken
with ``dropDuplicates`` on ``trip_id`` after the projection, so only the
few audit columns are shuffled and repeated ids collapse map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions import pricing as P
from cabmeter.functions.numeric import parse_number, round_half_away
from cabmeter.schemas import STORED_TRIP_COLUMNS, TRIP_COLUMNS

# Bounds of the random pace (minutes per mile) and traffic factor.
PACE_BOUNDS = (2.0, 8.0)
TRAFFIC_BOUNDS = (0.8, 2.0)
# Highest tip share.
MAX_TIP = 0.25
# Stored distances are cents; a match allows half a cent.
DISTANCE_TOLERANCE = 0.005

VALID_STATUSES = ("completed", "cancelled")
REQUIRED_FIELDS = (
    "pickup_datetime",
    "trip_distance",
    "trip_duration_minutes",
    "payment_method",
    "taxi_company",
    "rate_type",
)


def expected_rate_type(trips: DataFrame) -> Column:
    return P.rate_class(
        P.is_airport(F.col("pickup_zone"), F.col("dropoff_zone")), P.is_peak(F.col("pickup_datetime"))
    )


def fare_audit(trips: DataFrame) -> DataFrame:
    """Each trip's stored fare against the metered fare with no tip and
    with the highest tip, tax included."""
    rated = trips.withColumn("_rate", expected_rate_type(trips))
    metered = P.metered_fare(F.col("trip_distance"), F.col("trip_duration_minutes"), F.col("_rate"))
    checked = rated.select(
        "trip_id",
        metered.alias("metered_fare"),
        parse_number(F.col("fare_amount")).alias("fare"),
    ).withColumns(
        {
            "min_fare": round_half_away(F.col("metered_fare") * F.lit(1 + P.TAX_RATE), 2),
            "max_fare": round_half_away(
                F.col("metered_fare") * F.lit(1 + MAX_TIP) * F.lit(1 + P.TAX_RATE), 2
            ),
        }
    )
    checked = checked.withColumn(
        "in_range",
        F.when(
            F.col("fare").isNotNull() & F.col("metered_fare").isNotNull(),
            (F.col("min_fare") <= F.col("fare")) & (F.col("fare") <= F.col("max_fare")),
        ),
    )
    return checked.select("trip_id", "metered_fare", "min_fare", "max_fare", "fare", "in_range").dropDuplicates(
        ["trip_id"]
    )


def rate_type_audit(trips: DataFrame) -> DataFrame:
    """Each trip's stored rate type against the rule."""
    out = trips.select(
        "trip_id",
        expected_rate_type(trips).alias("expected_rate_type"),
        F.col("rate_type").alias("stored_rate_type"),
    )
    out = out.withColumn(
        "matches",
        F.coalesce(F.col("expected_rate_type") == F.col("stored_rate_type"), F.lit(False)),
    )
    return out.distinct()  # repeated trips have the same labels; all columns as keys plan a hash aggregate


def trip_measure_audit(trips: DataFrame) -> DataFrame:
    """Stored distance against the coordinates, duration against the pace
    and traffic bounds, dropoff against pickup plus duration."""
    d = F.col("trip_distance")
    expected = P.grid_distance(
        F.col("pickup_latitude"), F.col("pickup_longitude"), F.col("dropoff_latitude"), F.col("dropoff_longitude")
    )

    def at_least_five(x: Column) -> Column:
        return F.when(x < P.MIN_DURATION, F.lit(P.MIN_DURATION)).otherwise(x).cast("int")

    out = trips.select(
        "trip_id",
        expected.alias("expected_distance"),
        d,
        F.col("trip_duration_minutes"),
        at_least_five(F.floor(d * F.lit(PACE_BOUNDS[0] * TRAFFIC_BOUNDS[0]))).alias("min_duration"),
        at_least_five(F.floor(d * F.lit(PACE_BOUNDS[1] * TRAFFIC_BOUNDS[1]))).alias("max_duration"),
        (F.col("dropoff_datetime") == P.shift_minutes(F.col("pickup_datetime"), F.col("trip_duration_minutes"))).alias(
            "dropoff_matches"
        ),
    )
    out = out.withColumns(
        {
            "distance_matches": F.abs(d - F.col("expected_distance")) <= F.lit(DISTANCE_TOLERANCE),
            "duration_in_range": (F.col("min_duration") <= F.col("trip_duration_minutes"))
            & (F.col("trip_duration_minutes") <= F.col("max_duration")),
        }
    )
    return out.select(
        "trip_id",
        "expected_distance",
        "distance_matches",
        "min_duration",
        "max_duration",
        "duration_in_range",
        "dropoff_matches",
    ).dropDuplicates(["trip_id"])


def validate_trips(trips: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Every stored row with ``valid`` and the first rule it fails.

    ``boroughs`` holds the known borough names (one column ``borough``); it
    is a lookup; Spark picks the join by its size.
    """
    known = boroughs.select(F.col("borough").alias("_known")).distinct()
    pick = known.select(F.col("_known").alias("_pick_known"))
    drop = known.select(F.col("_known").alias("_drop_known"))
    flagged = trips.join(pick, F.col("pickup_borough") == F.col("_pick_known"), "left").join(
        drop, F.col("dropoff_borough") == F.col("_drop_known"), "left"
    )
    missing = None
    for name in REQUIRED_FIELDS:
        missing = F.col(name).isNull() if missing is None else missing | F.col(name).isNull()
    reason = (
        F.when(~F.coalesce(F.col("trip_status").isin(*VALID_STATUSES), F.lit(False)), F.lit("bad_status"))
        .when(parse_number(F.col("fare_amount")).isNull(), F.lit("bad_fare"))
        .when(F.col("_pick_known").isNull() | F.col("_drop_known").isNull(), F.lit("unknown_borough"))
        .when(missing, F.lit("missing_field"))
    )
    return flagged.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).select(
        *STORED_TRIP_COLUMNS, "valid", "reason"
    )


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One row per trip: rows equal in all 18 trip columns (NULL equal to
    NULL) collapse to the one with the lowest ``trip_id``.

    The lowest id and its stamp are ``min``/``min_by`` aggregates on fixed-width
    values, so Spark plans a hash aggregate reduced per partition before the
    shuffle: even a trip repeated a million times costs one row per task.
    """
    first = trips.groupBy(*TRIP_COLUMNS).agg(
        F.min("trip_id").alias("trip_id"), F.min_by("created_at", "trip_id").alias("created_at")
    )
    return first.select(*STORED_TRIP_COLUMNS)


def _spelling(frame: DataFrame, column: str, names: DataFrame, name: str) -> DataFrame:
    """Add ``fixed_<column>``: the text without outer spaces, in the spelling of
    the name in ``names`` that equals it apart from case; and ``known_<column>``."""
    lookup = names.groupBy(F.lower(name).alias("_lower")).agg(F.min(name).alias("_name"))
    text = F.trim(column)
    joined = frame.join(lookup, F.lower(text) == F.col("_lower"), "left")
    return joined.withColumns({f"fixed_{column}": F.coalesce("_name", text), f"known_{column}": F.col("_name").isNotNull()}).drop("_lower", "_name")


def check_repairs(trips: DataFrame, boroughs: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Every stored row with its repaired values (``fixed_<column>``), whether
    they differ (``changed``) and why the row cannot be used (``reason``, NULL if it can).

    Outer spaces go, statuses become lower case, boroughs and hotspot zones
    take the spelling of their lookup, and one dollar sign before a fare is
    removed.  Rows without a known status, known boroughs and a numeric fare
    cannot be used.
    """
    checked = trips
    for column in ("pickup_borough", "dropoff_borough"):
        checked = _spelling(checked, column, boroughs, "borough")
    for column in ("pickup_zone", "dropoff_zone"):
        checked = _spelling(checked, column, hotspots, "zone")
    checked = checked.withColumns({"fixed_trip_status": F.lower(F.trim("trip_status")), "fixed_fare_amount": F.regexp_replace(F.trim("fare_amount"), r"^\$", "")})
    fare = F.col("fixed_fare_amount")
    changed = F.lit(False)
    for column in REPAIRED:
        changed |= ~F.col(column).eqNullSafe(F.col(f"fixed_{column}"))
    reason = (
        F.when(~F.coalesce(F.col("fixed_trip_status").isin(*VALID_STATUSES), F.lit(False)), F.lit("bad_status"))
        .when(~(F.col("known_pickup_borough") & F.col("known_dropoff_borough")), F.lit("unknown_borough"))
        .when(parse_number(fare).isNull() | (fare != F.trim(fare)), F.lit("bad_fare"))
    )
    return checked.select(*STORED_TRIP_COLUMNS, *[f"fixed_{c}" for c in REPAIRED], changed.alias("changed"), reason.alias("reason"))


REPAIRED = ["pickup_borough", "dropoff_borough", "pickup_zone", "dropoff_zone", "trip_status", "fare_amount"]


def repaired_trips(checked: DataFrame) -> DataFrame:
    """The usable rows of ``check_repairs`` with their repaired values, each trip once."""
    usable = checked.where("reason is null")
    return dedupe_trips(usable.select(*[F.col(f"fixed_{c}" if c in REPAIRED else c).alias(c) for c in STORED_TRIP_COLUMNS]))


def hotspot_pickup_share(trips: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Pickups at each hotspot zone (exact zone text, any status) against the
    zone's configured probability: count, observed share of hotspot pickups,
    probability, and the difference in standard errors.

    Trips are counted per zone before the join; a zone without pickups stays,
    with a count of 0.
    """
    from pyspark.sql import Window

    spots = hotspots.select(
        F.col("zone").alias("_zone"), "borough", (F.col("weight") / F.sum("weight").over(Window.partitionBy())).alias(
            "probability"
        )
    )
    by_zone = trips.groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("_n"))
    counts = spots.join(by_zone, F.col("pickup_zone") == F.col("_zone"), "left").withColumn("pickups", F.coalesce("_n", F.lit(0).cast("long")))
    total = F.sum("pickups").over(Window.partitionBy())
    share = F.col("pickups") / total
    stderr = F.sqrt(F.col("probability") * (1 - F.col("probability")) / total)
    return counts.select(
        F.col("_zone").alias("zone"),
        "borough",
        "pickups",
        share.alias("share"),
        "probability",
        F.when(stderr > 0, (share - F.col("probability")) / stderr).alias("z_score"),
    )


def late_commits(trips: DataFrame, max_buckets: int = 1_000_000, bucket_ids: int | None = None) -> DataFrame:
    """Trips ingested with a ``created_at`` earlier than that of some lower
    ``trip_id``: the rows an incremental reader can miss, with how late.

    The running maximum over ``trip_id`` order is computed in two levels:
    ids are de-duplicated (copies share an id), cut into equal-width id
    buckets, maximised within each bucket by a window, and combined with the
    prefix maximum of all earlier buckets, taken over a table of one row per
    bucket.  The width is chosen from the id range so the two levels are
    balanced: about the square root of the range in buckets (at most
    ``max_buckets``), each holding about as many ids, unless ``bucket_ids``
    fixes the width.
    """
    from pyspark.sql import Window

    if bucket_ids is None:
        low, high = trips.agg(F.min("trip_id"), F.max("trip_id")).first()
        span = 0 if low is None else high - low + 1
        count = max(1, min(max_buckets, math.isqrt(span)))
        bucket_ids = max(1, -(-span // count))
    bucket = F.floor(F.col("trip_id") / F.lit(bucket_ids)).cast("long").alias("_bucket")
    stamps = trips.select("trip_id", "created_at")
    ids = stamps.dropDuplicates(["trip_id"]).withColumn("_bucket", bucket)
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # a maximum ignores repeats, so bucket maxima come straight from the rows
    per_bucket = stamps.groupBy(bucket).agg(F.max("created_at").alias("_bucket_max"))
    before = per_bucket.select("_bucket", F.max("_bucket_max").over(earlier).alias("_before"))
    inside = Window.partitionBy("_bucket").orderBy("trip_id").rowsBetween(Window.unboundedPreceding, -1)
    running = ids.withColumn("_inside", F.max("created_at").over(inside))
    joined = running.join(before, "_bucket", "left")
    prior = F.greatest(F.col("_inside"), F.col("_before"))
    late = joined.withColumn("earlier_max_created_at", prior).where(
        F.col("created_at") < F.col("earlier_max_created_at")
    )
    lag = (F.unix_micros("earlier_max_created_at") - F.unix_micros("created_at")) / F.lit(1e6)
    return late.select("trip_id", "created_at", "earlier_max_created_at", lag.alias("lag_seconds"))
