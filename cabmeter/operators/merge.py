"""Folding an increment summary into a stored route summary.

Routes are matched null-safe (a NULL borough matches a NULL borough) and
as stored text.  Every join here has a route summary on at least one
side, which holds one row per route, so adaptive execution can turn the
joins into broadcasts once it has measured that side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.labels import concat_label_lists, dedupe_label_list, union_label_lists
from cabmeter.functions.numeric import round_half_away
from cabmeter.functions.clock import run_stamp
from cabmeter.schemas import LABELS, MEASURES, ROUTE, SUMMARY_COLUMNS

AVERAGES = [summary_name for _, summary_name in MEASURES]
LISTS = [summary_name for _, summary_name in LABELS]


def _prefixed(frame: DataFrame, prefix: str, columns: list[str] | None = None) -> DataFrame:
    columns = columns or frame.columns
    return frame.select(*[F.col(c).alias(prefix + c) for c in columns])


def _same_route(prefix: str, other: str = "") -> Column:
    return F.col(other + ROUTE[0]).eqNullSafe(F.col(prefix + ROUTE[0])) & F.col(
        other + ROUTE[1]
    ).eqNullSafe(F.col(prefix + ROUTE[1]))


def route_keys(frame: DataFrame) -> DataFrame:
    """The distinct routes of a table."""
    return frame.select(*ROUTE).distinct()


def with_routes_in(frame: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``frame`` whose route occurs in ``keys`` (each row once)."""
    return frame.join(_prefixed(keys.select(*ROUTE), "_k_"), _same_route("_k_"), "left_semi")


def without_routes_in(frame: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``frame`` whose route does not occur in ``keys``."""
    return frame.join(_prefixed(keys.select(*ROUTE), "_k_"), _same_route("_k_"), "left_anti")


def overlapping_routes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct routes present in both summaries."""
    return with_routes_in(route_keys(stored), new)


def pair_old_new(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Each stored row beside the new row of its route (stored rows without
    one are dropped).  Columns keep their names with ``old_``/``new_``
    prefixes; the route is the stored one."""
    old = _prefixed(stored, "old_")
    fresh = _prefixed(new, "new_")
    return old.join(fresh, _same_route("new_", "old_"), "inner").withColumnsRenamed(
        {"old_" + k: k for k in ROUTE}
    )


def merged_average(old_avg: Column, old_n: Column, new_avg: Column, new_n: Column) -> Column:
    """Count-weighted mean of two rounded averages, rounded again.

    This is the formula a stored summary of rounded averages allows; it
    drifts from the exact mean, which only an exact state can give.
    """
    return round_half_away((old_avg * old_n + new_avg * new_n) / (old_n + new_n), 2)


def merge_counts(paired: DataFrame) -> DataFrame:
    return paired.select(
        *ROUTE,
        F.col("old_total_trips"),
        F.col("new_total_trips").alias("new_trips"),
        (F.col("old_total_trips") + F.col("new_total_trips")).alias("total_trips"),
    )


def merge_averages(paired: DataFrame) -> DataFrame:
    return paired.select(
        *ROUTE,
        *[
            merged_average(
                F.col("old_" + name),
                F.col("old_total_trips"),
                F.col("new_" + name),
                F.col("new_total_trips"),
            ).alias(name)
            for name in AVERAGES
        ],
    )


def merge_label_lists(paired: DataFrame, distinct: bool = False) -> DataFrame:
    """Stored list then new list; with ``distinct`` each label once, sorted."""
    combine = union_label_lists if distinct else concat_label_lists
    return paired.select(
        *ROUTE, *[combine(F.col("old_" + n), F.col("new_" + n)).alias(n) for n in LISTS]
    )


def merge_latest_company(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per stored row: the increment's top company when its route has new
    trips (even a NULL one), else the stored company."""
    fresh = _prefixed(new.select(*ROUTE, "most_used_taxi_company"), "new_").withColumn(
        "_has_new", F.lit(True)
    )
    joined = stored.join(fresh, _same_route("new_"), "left")
    return joined.select(
        *ROUTE,
        F.when(F.col("_has_new"), F.col("new_most_used_taxi_company"))
        .otherwise(F.col("most_used_taxi_company"))
        .alias("most_used_taxi_company"),
    )


def _merged_row(run_at: datetime | None, distinct_lists: bool, old: str, new: str) -> list[Column]:
    combine = union_label_lists if distinct_lists else concat_label_lists
    trips = F.col(old + "total_trips") + F.col(new + "total_trips")
    columns = {
        "total_trips": trips,
        "most_used_taxi_company": F.col(new + "most_used_taxi_company"),
        "created_at": run_stamp(run_at),
    }
    for name in AVERAGES:
        columns[name] = merged_average(
            F.col(old + name), F.col(old + "total_trips"), F.col(new + name), F.col(new + "total_trips")
        )
    for name in LISTS:
        columns[name] = combine(F.col(old + name), F.col(new + name))
    return [columns[name].alias(name) for name in SUMMARY_COLUMNS[2:]]


def upsert_summary(
    stored: DataFrame,
    new: DataFrame,
    run_at: datetime | None = None,
    distinct_lists: bool = False,
    dedupe_untouched: bool = False,
) -> DataFrame:
    """Fold the increment into the stored summary with one full outer join:
    shared routes merged, untouched stored rows kept, new routes added.

    ``distinct_lists`` merges label lists as sorted sets instead of
    concatenating them; ``dedupe_untouched`` also cleans the lists of
    stored rows that receive nothing new.
    """
    old = _prefixed(stored, "o_").withColumn("_old", F.lit(True))
    fresh = _prefixed(new, "n_").withColumn("_new", F.lit(True))
    joined = old.join(fresh, _same_route("n_", "o_"), "full_outer")
    both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    only_old = F.col("_new").isNull()
    merged = dict(zip(SUMMARY_COLUMNS[2:], _merged_row(run_at, distinct_lists, "o_", "n_")))
    out = []
    for name in SUMMARY_COLUMNS:
        if name in ROUTE:
            out.append(F.when(F.col("_old"), F.col("o_" + name)).otherwise(F.col("n_" + name)).alias(name))
            continue
        kept = F.col("o_" + name)
        if dedupe_untouched and name in LISTS:
            kept = dedupe_label_list(kept)
        out.append(
            F.when(both, merged[name])
            .when(only_old, kept)
            .otherwise(F.col("n_" + name))
            .alias(name)
        )
    return joined.select(*out)


def union_merge_parts(stored: DataFrame, new: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """The same fold as three stacked parts: untouched stored rows, rows of
    brand-new routes, and merged rows of shared routes."""
    untouched = without_routes_in(stored, new)
    brand_new = without_routes_in(new, stored)
    paired = _prefixed(stored, "o_").join(_prefixed(new, "n_"), _same_route("n_", "o_"), "inner")
    merged = paired.select(
        *[F.col("o_" + k).alias(k) for k in ROUTE], *_merged_row(run_at, False, "o_", "n_")
    )
    return (
        untouched.select(SUMMARY_COLUMNS)
        .unionByName(brand_new.select(SUMMARY_COLUMNS))
        .unionByName(merged)
    )


def union_disjoint(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored rows followed by increment rows, nothing merged."""
    return stored.select(SUMMARY_COLUMNS).unionByName(new.select(SUMMARY_COLUMNS))


def stamp_processed(stored: DataFrame, new: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Per route in either summary: the run time if it got new trips, else
    its newest stored stamp."""
    tagged = stored.select(*ROUTE, "created_at", F.lit(False).alias("_new")).unionByName(
        new.select(*ROUTE, F.lit(None).cast("timestamp").alias("created_at"), F.lit(True).alias("_new"))
    )
    return tagged.groupBy(*ROUTE).agg(
        F.when(F.max("_new"), run_stamp(run_at)).otherwise(F.max("created_at")).alias("created_at")
    )


def latest_rows(stored: DataFrame) -> DataFrame:
    """One row per route from an append-polluted summary: the newest stamp,
    then the most trips, then the first by the remaining columns
    (ascending, NULL last).

    Computed as a ``min_by`` aggregate rather than a sorted window, so rows
    are reduced per partition before the shuffle and a route with most of
    the history never lands whole in one task.
    """
    order = [(-F.unix_micros("created_at")), -F.col("total_trips")]
    for name in AVERAGES + ["payment_methods", "most_used_taxi_company", "trip_status_summary", "rate_type_summary"]:
        order += [F.col(name).isNull(), F.col(name)]
    rest = [c for c in SUMMARY_COLUMNS if c not in ROUTE]
    picked = stored.groupBy(*ROUTE).agg(
        F.min_by(F.struct(*rest), F.struct(*order)).alias("_row")
    )
    return picked.select(*ROUTE, *[F.col("_row." + c).alias(c) for c in rest])


def run_metrics(trips: DataFrame, stored: DataFrame, mark_micros: int | None) -> DataFrame:
    """The five counts a refresh run reports, in one pass over trips.

    Trips and stored routes are stacked and grouped by route, so every
    count comes out of a single partial aggregation per route.
    """
    if mark_micros is None:
        is_new = F.lit(True)
    else:
        is_new = F.col("created_at") > F.timestamp_micros(F.lit(mark_micros).cast("long"))
    per_trip = trips.select(
        *ROUTE,
        F.lit(1).alias("trips"),
        is_new.cast("int").alias("new"),
        (is_new & (F.col("trip_status") == "completed")).cast("int").alias("new_done"),
        F.lit(0).alias("stored"),
    )
    per_stored = stored.select(
        *ROUTE, F.lit(0).alias("trips"), F.lit(0).alias("new"), F.lit(0).alias("new_done"), F.lit(1).alias("stored")
    )
    by_route = per_trip.unionByName(per_stored).groupBy(*ROUTE).agg(
        F.sum("trips").alias("trips"),
        F.sum("new").alias("new"),
        F.sum("new_done").alias("new_done"),
        F.max("stored").alias("stored"),
    )
    in_new = F.col("new_done") > 0
    in_old = F.col("stored") > 0
    return by_route.agg(
        F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("total_trips"),
        F.coalesce(F.sum("new"), F.lit(0)).cast("long").alias("new_trips"),
        F.coalesce(F.sum("new_done"), F.lit(0)).cast("long").alias("new_completed_trips"),
        F.count_if(in_new & in_old).alias("overlapping_routes"),
        F.count_if(in_new | in_old).alias("output_routes"),
    )
