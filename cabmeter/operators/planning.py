"""Where pickups cluster, and how many to expect in the coming week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.pricing import MICROS_PER_DAY, MICROS_PER_HOUR
from cabmeter.operators.filters import completed_trips

CELL = 1_000  # side of a cell in millionths of a degree
DENSE_SHARE = 1_000  # a dense cell holds at least one in so many pickups, so there are at most as many
LEARN_DAYS, FORECAST_DAYS = 14, 7
PRIOR_DAYS = 7  # weight of the borough's overall mean against the days an hour was seen


def _clusters(cells: list[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
    """For each cell the southernmost, then westernmost of those it touches, also through others."""
    first: dict[tuple[int, int], tuple[int, int]] = {}
    known = set(cells)
    for start in sorted(cells):
        waiting = [] if start in first else [start]
        while waiting:
            cell = waiting.pop()
            if cell not in first:
                first[cell] = start
                waiting += known.intersection((cell[0] + i, cell[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1))
    return first


def pickup_hotspots(trips: DataFrame) -> DataFrame:
    """Groups of touching dense cells as hotspots, busiest first.

    Only the dense cells reach the driver, at most ``DENSE_SHARE`` of them.
    """
    millionths = lambda name: F.rint(F.col(name) * 1_000_000).cast("long")
    known = trips.where("pickup_latitude is not null and pickup_longitude is not null").dropDuplicates(["trip_id"])
    cell = lambda name: F.floor(F.col(name) / CELL).cast("long")
    placed = known.select("pickup_zone", "pickup_borough", millionths("pickup_latitude").alias("lat"), millionths("pickup_longitude").alias("lon"))
    placed = placed.withColumns({"south": cell("lat"), "west": cell("lon")})
    total = placed.count()
    dense = placed.groupBy("south", "west").count().where(F.col("count") * DENSE_SHARE >= total)
    clusters = _clusters([(row.south, row.west) for row in dense.collect()])
    rows = [(*cell, *first) for cell, first in clusters.items()]
    spots = trips.sparkSession.createDataFrame(rows, "south long, west long, first_south long, first_west long")

    spot = ["first_south", "first_west"]
    counted = placed.join(F.broadcast(spots), ["south", "west"]).groupBy(*spot, "pickup_zone", "pickup_borough").agg(
        F.count("*").alias("n"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon")
    )

    def most(name: str) -> DataFrame:
        """The most frequent value of each hotspot."""
        values = counted.where(F.col(name).isNotNull()).groupBy(*spot, name).agg(F.sum("n").alias("n"))
        return values.groupBy(*spot).agg(F.min_by(name, F.struct(-F.col("n"), F.col(name))).alias(name))

    sums = counted.groupBy(*spot).agg(F.sum("n").alias("trips"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon"))
    found = sums.join(most("pickup_zone"), spot, "left").join(most("pickup_borough"), spot, "left")
    mean = lambda name: F.col(name) / F.col("trips") / 1_000_000
    return found.select(
        F.row_number().over(Window.orderBy(F.desc("trips"), *spot)).alias("rank"), F.col("pickup_zone").alias("zone"), F.col("pickup_borough").alias("borough"),
        mean("lat").alias("latitude"), mean("lon").alias("longitude"), "trips", (F.col("trips") / F.lit(total)).alias("weight"),
    )


def hourly_pickups(trips: DataFrame, start_micros: int, days: int) -> DataFrame:
    """Completed trips by pickup borough and hour (its start in microseconds) over ``days`` days from ``start_micros``."""
    at = F.unix_micros("pickup_datetime")
    rows = completed_trips(trips).where((at >= start_micros) & (at < start_micros + days * MICROS_PER_DAY)).dropDuplicates(["trip_id"])
    return rows.groupBy(F.col("pickup_borough").alias("borough"), (at - F.pmod(at, F.lit(MICROS_PER_HOUR))).alias("hour")).agg(F.count("*").alias("trips"))


def forecast_pickups(trips: DataFrame, boroughs: DataFrame, start_micros: int) -> DataFrame:
    """Expected pickups for each borough and hour of the week from ``start_micros`` (a UTC midnight).

    Each hour of the day is expected as often as over the last two weeks,
    drawn towards the borough's overall mean, as few days say little about one
    hour.  Only trips stored before the start are used.
    """
    hour_of = lambda column: F.pmod(column, F.lit(MICROS_PER_DAY))
    stored = trips.where(F.unix_micros("created_at") < start_micros)
    past = hourly_pickups(stored, start_micros - LEARN_DAYS * MICROS_PER_DAY, LEARN_DAYS)
    by_hour = past.groupBy("borough", hour_of(F.col("hour")).alias("hour_of_day")).agg(F.sum("trips").alias("seen"))
    overall = by_hour.groupBy("borough").agg((F.sum("seen") / (24 * LEARN_DAYS)).alias("mean"))
    hours = F.explode(F.sequence(F.lit(start_micros), F.lit(start_micros + FORECAST_DAYS * MICROS_PER_DAY - MICROS_PER_HOUR), F.lit(MICROS_PER_HOUR)))
    week = boroughs.select("borough").distinct().select("borough", hours.alias("hour")).withColumn("hour_of_day", hour_of(F.col("hour")))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    expected: Column = (zero("seen") + PRIOR_DAYS * zero("mean")) / (LEARN_DAYS + PRIOR_DAYS)
    joined = week.join(by_hour, ["borough", "hour_of_day"], "left").join(overall, "borough", "left")
    return joined.select("borough", F.timestamp_micros("hour").alias("hour_start"), expected.cast("double").alias("expected_trips"))


def forecast_error(trips: DataFrame, boroughs: DataFrame, start_micros: int) -> float | None:
    """Mean absolute error per borough and hour of the forecast for the week from ``start_micros``, which has passed."""
    actual = hourly_pickups(trips, start_micros, FORECAST_DAYS).withColumn("hour_start", F.timestamp_micros("hour"))
    both = forecast_pickups(trips, boroughs, start_micros).join(actual, ["borough", "hour_start"], "left")
    return both.agg(F.avg(F.abs(F.col("expected_trips") - F.coalesce("trips", F.lit(0))))).first()[0]
