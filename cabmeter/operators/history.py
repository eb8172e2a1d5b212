"""The route summary as it should have stood after every run.

Trips are reduced to one row per route, run and combination of labels
first.  What follows works on these rows only, whose number depends on the
time covered and not on the number of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.labels import join_labels
from cabmeter.functions.numeric import rounded_mean
from cabmeter.operators.filters import completed_trips
from cabmeter.operators.route_state import measure_cents
from cabmeter.schemas import LABELS, MEASURES, ROUTE, SUMMARY_COLUMNS

RUN_MICROS = 10 * 60 * 1_000_000


def _on_route(left: str, right: str, *more: str):
    condition = F.lit(True)
    for key in (*ROUTE, *more):
        condition &= F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}"))
    return condition


def summary_history(trips: DataFrame, every_micros: int = RUN_MICROS) -> DataFrame:
    """One row per route and run that adds trips to it: the route's summary by then.

    Runs take place at full multiples of ``every_micros`` and cover all
    completed trips stored up to that moment; ``created_at`` is the run.
    """
    stamp = F.unix_micros("created_at")
    run = (stamp + F.pmod(-stamp, F.lit(every_micros))).alias("run")
    parts = {"cents": ("cents", F.sum), "rest": ("rest", F.sum), "n": ("cents", F.count)}
    measures = {f"{measure}_{part}": use(f"{measure}_{of}") for measure, _ in MEASURES for part, (of, use) in parts.items()}
    cents = measure_cents(completed_trips(trips))
    added = cents.groupBy(*ROUTE, run, "taxi_company", *[label for label, _ in LABELS]).agg(
        F.count("*").alias("trips"), *[value.alias(name) for name, value in measures.items()]
    )

    so_far = Window.partitionBy(*ROUTE).orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    totals = added.groupBy(*ROUTE, "run").agg(*[F.sum(name).alias(name) for name in ["trips", *measures]])
    totals = totals.select(*ROUTE, "run", *[F.sum(name).over(so_far).alias(name) for name in ["trips", *measures]])

    # Each label with the first run that saw it; a run lists those seen by then.
    seen = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(label).alias("label")) for label, name in LABELS])).alias("seen")
    first = added.select(*ROUTE, "run", seen).where("seen.label is not null").groupBy(*ROUTE, "seen").agg(F.min("run").alias("since"))
    labels = first.groupBy(*ROUTE).agg(F.collect_list(F.struct("since", "seen")).alias("labels"))

    def listed(name: str) -> Column:
        by_then = F.filter("labels", lambda x: (x["since"] <= F.col("run")) & (x["seen"]["name"] == name))
        return join_labels(F.transform(by_then, lambda x: x["seen"]["label"]))

    # Every company of a route at every run of it, with its trips by then.
    companies = added.where("taxi_company is not null").groupBy(*ROUTE, "taxi_company", "run").agg(F.sum("trips").alias("new"))
    grid = totals.select(*ROUTE, "run").alias("t").join(companies.select(*ROUTE, "taxi_company").distinct().alias("c"), _on_route("t", "c")).select("t.*", "taxi_company")
    known = grid.alias("g").join(companies.alias("n"), _on_route("g", "n", "taxi_company", "run"), "left").select("g.*", "new")
    by_then = known.withColumn("n", F.coalesce(F.sum("new").over(Window.partitionBy(*ROUTE, "taxi_company").orderBy("run").rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))
    leader = by_then.where("n > 0").groupBy(*ROUTE, "run").agg(F.min_by("taxi_company", F.struct(-F.col("n"), F.col("taxi_company"))).alias("most_used_taxi_company"))

    whole = totals.alias("t").join(labels.alias("l"), _on_route("t", "l"), "left").select("t.*", "labels")
    whole = whole.alias("t").join(leader.alias("c"), _on_route("t", "c", "run"), "left").select("t.*", "most_used_taxi_company")
    means = {name: rounded_mean(F.col(f"{measure}_cents"), F.col(f"{measure}_n"), F.col(f"{measure}_rest")) for measure, name in MEASURES}
    return whole.withColumns(means | {name: listed(name) for _, name in LABELS} | {"total_trips": F.col("trips"), "created_at": F.timestamp_micros("run")}).select(SUMMARY_COLUMNS)
