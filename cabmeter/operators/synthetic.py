"""Synthetic trips with the project's distributions, for seeding and load
tests.  Any table of ids (and request times) becomes a trip table.

Hotspots and borough boxes form one lookup table of places: boxes with a
zone, a borough and an interval of the unit range as long as their odds.
One draw picks the place, whatever its kind.  The choice is a hash join on a
bucket of the draw (each bucket lists the places whose interval overlaps
it), so a row meets one or two candidates, never the whole table.  Spark
picks the join by the lookup's size; a broadcast one shuffles no trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions import pricing as P
from cabmeter.functions.draws import uniform, uniform_between, uniform_int, weighted_pick
from cabmeter.schemas import STORED_TRIP_COLUMNS

# Distribution parameters of generated trips.
STREET_ZONE = "Street Location"
HOTSPOT_SHARE = 0.6  # pickups at a hotspot; the rest are street points
SAME_BOROUGH_DROPOFF = 0.7  # dropoffs at a street point in the pickup borough
JITTER_DEGREES = 0.001  # hotspot points move up to this far on each axis
COORDINATE_DIGITS = 6
PASSENGER_COUNTS = [1, 2, 3, 4, 5, 6]
PASSENGER_WEIGHTS = [50, 25, 15, 7, 2, 1]
PAYMENT_METHODS = ["Credit Card", "Cash", "Mobile Payment", "Debit Card"]
TAXI_COMPANIES = ["Metro Yellow Cab", "Borough Green Cab", "RideLink", "Zoomly", "PoolVan"]
COMPLETED_SHARE = 0.95
PACE_RANGE = (2.0, 8.0)  # minutes per mile
TRAFFIC_RANGE = (0.8, 2.0)
TIP_RANGE = (0.0, 0.25)  # share of the metered fare
MAX_PICKUP_LAG_MINUTES = 180
DEFAULT_SEED = 42
_COORDINATE_SCALE = float(10**COORDINATE_DIGITS)


def _coordinate(value: Column) -> Column:
    """Round a drawn coordinate to 6 decimals (nearest, ties to even)."""
    return F.rint(value * _COORDINATE_SCALE) / _COORDINATE_SCALE


_BOX = ["lat_min", "lat_max", "lon_min", "lon_max"]


def _streets(bounds: DataFrame, share: float) -> DataFrame:
    """Borough boxes with equal odds, from 0 to ``share``; each is its borough's ``home``."""
    order, everything = Window.orderBy("borough"), Window.partitionBy()
    number, count = F.row_number().over(order), F.count("*").over(everything)
    placed = bounds.select(F.lit(STREET_ZONE).alias("zone"), "borough", *_BOX, ((number - 1) * share / count).alias("low"), (number * share / count).alias("high"))
    return placed.withColumn("home", F.col("low"))


def _hotspots(hotspots: DataFrame, share: float) -> DataFrame:
    """Small boxes around the hotspots with odds by weight, from 1 - ``share`` to 1."""
    order, everything = Window.orderBy("zone"), Window.partitionBy()
    running = F.sum("weight").over(order.rowsBetween(Window.unboundedPreceding, 0))
    high = F.when(F.lead("zone").over(order).isNull(), 1.0).otherwise(1 - share + share * running / F.sum("weight").over(everything))
    edges = [(F.col(axis) + side * JITTER_DEGREES) for axis in ("latitude", "longitude") for side in (-1, 1)]
    placed = hotspots.select("zone", "borough", *[edge.alias(name) for edge, name in zip(edges, _BOX, strict=True)], high.alias("high"))
    return placed.withColumn("low", F.coalesce(F.lag("high").over(order), F.lit(1 - share)))


class Geography:
    """Places for drawing locations: hotspots, borough boxes, or both.

    With both, a hotspot is drawn with probability ``HOTSPOT_SHARE``.
    """

    def __init__(self, hotspots: DataFrame | None = None, bounds: DataFrame | None = None, buckets: int = 256):
        self.buckets = buckets
        if bounds is not None and bounds.isEmpty():
            raise ValueError("borough_bounds is empty")
        share = 1.0 if bounds is None else 0.0 if hotspots is None else HOTSPOT_SHARE
        streets = None if bounds is None else _streets(bounds, 1 - share)
        places = streets
        if hotspots is not None:
            places = _hotspots(hotspots, share)
            if streets is None:
                places = places.withColumn("home", F.lit(None).cast("double"))
            else:
                places = places.join(streets.select("borough", "home"), "borough", "left").unionByName(streets)
        last = F.least(F.floor(F.col("high") * buckets), F.lit(buckets - 1))
        self.places = places.withColumn("bucket", F.explode(F.sequence(F.floor(F.col("low") * buckets), last)))

    def locate(self, frame: DataFrame, place: Column, key: Column, seed: int, tag: str) -> DataFrame:
        """Add ``{tag}_latitude, {tag}_longitude, {tag}_borough, {tag}_zone`` and
        ``{tag}_home``: a uniform point of the place whose interval holds ``place``.
        ``home`` is a value that picks the borough's own box."""
        drawn = frame.withColumn(f"{tag}_draw", place).withColumn(f"{tag}_in", F.floor(F.col(f"{tag}_draw") * self.buckets))
        places = self.places.select(*[F.col(c).alias(f"{tag}_{c}") for c in self.places.columns])
        u = F.col(f"{tag}_draw")
        joined = drawn.join(places, (F.col(f"{tag}_in") == F.col(f"{tag}_bucket")) & (u >= F.col(f"{tag}_low")) & (u < F.col(f"{tag}_high")), "left")

        def point(axis: str) -> Column:
            low, high = F.col(f"{tag}_{axis}_min"), F.col(f"{tag}_{axis}_max")
            return _coordinate(low + uniform(seed, key, f"{tag}:{axis}") * (high - low))

        scratch = [f"{tag}_{c}" for c in ("draw", "in", "bucket", "low", "high", *_BOX)]
        return joined.withColumns({f"{tag}_latitude": point("lat"), f"{tag}_longitude": point("lon")}).drop(*scratch)

    def pickup(self, frame: DataFrame, key: Column, seed: int) -> DataFrame:
        """A pickup location as trip columns, and ``pickup_home``."""
        return self.locate(frame, uniform(seed, key, "pickup:place"), key, seed, "pickup")

    def pickup_and_dropoff(self, frame: DataFrame, key: Column, seed: int) -> DataFrame:
        """Both ends as trip columns; the dropoff is often a street point in the pickup borough."""
        near = uniform(seed, key, "dropoff:kind") < F.lit(SAME_BOROUGH_DROPOFF)
        place = F.when(near, F.col("pickup_home")).otherwise(uniform(seed, key, "dropoff:place"))
        return self.locate(self.pickup(frame, key, seed), place, key, seed, "dropoff").drop("pickup_home", "dropoff_home")


def trip_attributes(frame: DataFrame, key: Column, seed: int) -> DataFrame:
    """Passengers, payment method, company and status, each drawn on its own."""
    return frame.withColumns(
        {
            "passenger_count": weighted_pick(
                uniform(seed, key, "passengers"), PASSENGER_COUNTS, PASSENGER_WEIGHTS
            ).cast("int"),
            "payment_method": weighted_pick(
                uniform(seed, key, "payment"), PAYMENT_METHODS, [1] * len(PAYMENT_METHODS)
            ),
            "taxi_company": weighted_pick(
                uniform(seed, key, "company"), TAXI_COMPANIES, [1] * len(TAXI_COMPANIES)
            ),
            "trip_status": F.when(
                uniform(seed, key, "status") < F.lit(COMPLETED_SHARE), F.lit("completed")
            ).otherwise(F.lit("cancelled")),
        }
    )


def generate_trips(
    ids: DataFrame, geography: Geography, seed: int = DEFAULT_SEED,
    id_column: str = "request_id", time_column: str = "requested_at",
) -> DataFrame:
    """Turn ids and ingestion times into full trips: locations, times,
    distance, duration, rate type and fare (a number; ``as_stored_trips``
    formats it for the trip store), then passengers and labels.  Cancelled
    trips are priced like any other."""
    key = F.col(id_column)
    base = ids.select(F.col(id_column), F.col(time_column).alias("created_at"))
    trips = geography.pickup_and_dropoff(base, key, seed)
    trips = trips.withColumn(
        "trip_distance",
        P.grid_distance(
            F.col("pickup_latitude"), F.col("pickup_longitude"), F.col("dropoff_latitude"), F.col("dropoff_longitude")
        ),
    )
    trips = trips.withColumns(
        {
            "trip_duration_minutes": P.trip_minutes(
                F.col("trip_distance"),
                uniform_between(seed, key, "pace", *PACE_RANGE),
                uniform_between(seed, key, "traffic", *TRAFFIC_RANGE),
            ),
            "pickup_datetime": P.shift_minutes(
                F.col("created_at"), -uniform_int(seed, key, "lag", 0, MAX_PICKUP_LAG_MINUTES)
            ),
        }
    )
    trips = trips.withColumns(
        {
            "dropoff_datetime": P.shift_minutes(F.col("pickup_datetime"), F.col("trip_duration_minutes")),
            "rate_type": P.rate_class(
                P.is_airport(F.col("pickup_zone"), F.col("dropoff_zone")), P.is_peak(F.col("pickup_datetime"))
            ),
        }
    )
    metered = P.metered_fare(F.col("trip_distance"), F.col("trip_duration_minutes"), F.col("rate_type"))
    trips = trips.withColumn(
        "fare", P.priced_fare(metered, uniform_between(seed, key, "tip", *TIP_RANGE))
    )
    trips = trip_attributes(trips, key, seed)
    return trips.withColumn("fare_amount", F.col("fare")).withColumn("trip_id", key.cast("long")).select(
        *STORED_TRIP_COLUMNS
    )


def as_stored_trips(generated: DataFrame) -> DataFrame:
    """Generated trips in the trip store's layout, the fare as two-decimal text."""
    return generated.withColumn("fare_amount", P.fare_text(F.col("fare_amount")))
