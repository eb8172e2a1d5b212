"""Route summaries: one row per (pickup_borough, dropoff_borough).

Counts and cent sums are partial aggregates, so each input partition is
reduced to a handful of rows per route before the first shuffle; a route
holding half of all trips costs no more in the shuffle than any other.
Label sets and the top company are then computed from that reduced data.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.clock import run_stamp
from cabmeter.operators.filters import completed_trips
from cabmeter.operators.route_state import publish_state, trip_state
from cabmeter.schemas import ROUTE

def summarize_routes(trips: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """The route summary of a trip table's completed trips.

    Repeated rows count each time; NULL boroughs form their own route.  It
    is the published form of the exact route state, so a one-shot summary
    and any sequence of incremental runs share one definition.
    """
    return publish_state(trip_state(trips, run_stamp(run_at)))


def cross_borough_share(trips: DataFrame) -> DataFrame:
    """Completed trips within one borough, across boroughs, and unknown."""
    done = completed_trips(trips)
    known = F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull()
    same = known & (F.col("pickup_borough") == F.col("dropoff_borough"))
    counts = done.agg(
        F.count_if(same).alias("same_borough_trips"),
        F.count_if(known & ~same).alias("cross_borough_trips"),
        F.count_if(~known).alias("unknown_trips"),
    )
    total = F.col("same_borough_trips") + F.col("cross_borough_trips")
    return counts.withColumn(
        "cross_share",
        F.when(total > 0, F.col("cross_borough_trips") / total),
    )


def top_routes(summary: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest routes, ties broken by route (NULL last), ranked 1..k.

    ``orderBy().limit()`` plans as a top-k per partition followed by one
    small merge, never a full sort.
    """
    order = [
        F.col("total_trips").desc(),
        F.col("pickup_borough").asc_nulls_last(),
        F.col("dropoff_borough").asc_nulls_last(),
    ]
    top = summary.orderBy(*order).limit(k)
    # The window runs over at most k rows after the limit.
    from pyspark.sql import Window

    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        *ROUTE,
        "total_trips",
        "avg_trip_distance",
        "avg_fare_amount",
        "created_at",
    )


def preview_summary(summary: DataFrame, n: int = 10) -> DataFrame:
    """The first n routes in route order (NULL last), values untruncated."""
    return summary.orderBy(
        F.col("pickup_borough").asc_nulls_last(), F.col("dropoff_borough").asc_nulls_last()
    ).limit(n)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp on the UTC clock."""
    micros = F.unix_micros(ts)
    day = F.lit(86_400_000_000)
    days = F.call_function("div", micros - F.pmod(micros, day), day)
    return F.date_from_unix_date(days.cast("int"))


def route_daily_trends(trips: DataFrame) -> DataFrame:
    """Completed trips, average distance and average fare per route and
    UTC pickup day; trips without a pickup time form a NULL day."""
    from cabmeter.functions.numeric import rounded_mean
    from cabmeter.operators.route_state import measure_cents

    cents = measure_cents(completed_trips(trips)).withColumn("pickup_date", utc_date(F.col("pickup_datetime")))
    return cents.groupBy(*ROUTE, "pickup_date").agg(
        F.count(F.lit(1)).alias("total_trips"),
        rounded_mean(F.sum("trip_distance_cents"), F.count("trip_distance_cents"), F.sum("trip_distance_rest")).alias("avg_trip_distance"),
        rounded_mean(F.sum("fare_cents"), F.count("fare_cents"), F.sum("fare_rest")).alias("avg_fare_amount"),
    )


def company_route_share(trips: DataFrame) -> DataFrame:
    """Completed trips per route and company, each company's share of its
    route and its rank (most trips first, ties by name, NULL company last).

    The window runs over the per-company totals, a few rows per route.
    """
    from pyspark.sql import Window

    per_company = completed_trips(trips).groupBy(*ROUTE, "taxi_company").agg(F.count(F.lit(1)).alias("trips"))
    route = Window.partitionBy(*ROUTE)
    order = route.orderBy(F.col("trips").desc(), F.col("taxi_company").asc_nulls_last())
    return per_company.select(
        *ROUTE,
        "taxi_company",
        "trips",
        F.sum("trips").over(route).alias("route_trips"),
        (F.col("trips") / F.sum("trips").over(route)).alias("share"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def hourly_rate_mix(trips: DataFrame) -> DataFrame:
    """Completed trips per UTC pickup hour and stored rate type, with each
    rate type's share of its hour (NULL hour for trips without a pickup)."""
    from pyspark.sql import Window

    from cabmeter.functions.pricing import utc_hour

    counts = (
        completed_trips(trips)
        .withColumn("pickup_hour", utc_hour(F.col("pickup_datetime")))
        .groupBy("pickup_hour", "rate_type")
        .agg(F.count(F.lit(1)).alias("total_trips"))
    )
    hour = Window.partitionBy("pickup_hour")
    return counts.withColumn("share", F.col("total_trips") / F.sum("total_trips").over(hour))


def route_fare_per_mile(trips: DataFrame) -> DataFrame:
    """Total fare over total distance of completed trips per route and rate
    type, counting trips whose fare and distance are both known."""
    from cabmeter.functions.numeric import rounded_ratio
    from cabmeter.operators.route_state import measure_cents

    cents = measure_cents(completed_trips(trips))
    priced = F.col("fare_cents").isNotNull() & F.col("trip_distance_cents").isNotNull()
    grouped = cents.groupBy(*ROUTE, "rate_type").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(priced).alias("priced_trips"),
        F.sum(F.when(priced, F.col("fare_cents"))).alias("_fare"),
        F.sum(F.when(priced, F.col("trip_distance_cents"))).alias("_miles"),
    )
    return grouped.select(
        *ROUTE, "rate_type", "total_trips", "priced_trips", rounded_ratio(F.col("_fare"), F.col("_miles")).alias("fare_per_mile")
    )
