"""Refresh runs over a small hand-worked trip history."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabmeter.functions.numeric import round_half_away
from cabmeter.operators.merge import merged_average
from cabmeter.operators.route_summary import summarize_routes
from cabmeter.plans import refresh
from cabmeter.schemas import STORED_TRIP_SCHEMA
from cabmeter.session import new_work_dir

DAY = dt.datetime(2025, 9, 3)


def at(hour, minute):
    return DAY.replace(hour=hour, minute=minute)


# id, created, pickup, dropoff, miles, minutes, fare, payment, company, rate, status
HISTORY = [
    (1, at(10, 1), "Manhattan", "Manhattan", 1.00, 10, "10.00", "Cash", "Uber", "standard", "completed"),
    (2, at(10, 2), "Manhattan", "Manhattan", 2.00, 11, "20.00", "Credit Card", "Uber", "peak_hours", "completed"),
    (3, at(10, 3), "Manhattan", "Manhattan", 2.00, 11, "20.00", "Cash", "Uber", "standard", "completed"),
    (4, at(10, 4), "Brooklyn", "Queens", 5.00, 30, "40.00", "Cash", "Via", "standard", "completed"),
    (5, at(10, 5), "Queens", "Queens", 9.00, 40, "60.00", "Cash", "Lyft", "standard", "cancelled"),
    (6, at(10, 11), "Manhattan", "Manhattan", 2.50, 14, "24.00", "Cash", "Lyft", "standard", "completed"),
    (7, at(10, 12), "Manhattan", "Manhattan", 2.52, 16, "26.02", "Cash", "Lyft", "standard", "completed"),
    (8, at(10, 13), "Queens", "Manhattan", 7.00, 25, "35.00", "Debit Card", "Via", "airport", "completed"),
    (9, at(10, 21), "Brooklyn", "Brooklyn", 1.00, 5, "8.00", "Cash", "Uber", "standard", "cancelled"),
]
RUNS = [at(10, 10), at(10, 20), at(10, 30), at(10, 40)]


def trip_rows(spark, history):
    rows = []
    for tid, created, pu, do, miles, minutes, fare, pay, company, rate, status in history:
        rows.append(
            (created, created, 1, miles, minutes, None, None, pu, "Street Location", None, None, do,
             "Street Location", fare, pay, company, rate, status, created, tid)
        )
    return spark.createDataFrame(rows, STORED_TRIP_SCHEMA)


def as_of(trips, when):
    return trips.where(F.col("created_at") <= F.lit(when))


def by_route(frame):
    return {(r.pickup_borough, r.dropoff_borough): r for r in frame.collect()}


def test_exact_runs_match_hand_worked_figures(spark):
    trips = trip_rows(spark, HISTORY)
    job = refresh.IncrementalSummary(spark, new_work_dir(spark, "test-exact"))
    reports = [job.run(as_of(trips, when), run_at=when) for when in RUNS]
    assert [r.ran for r in reports] == [True, True, True, False]
    assert [r.output_routes for r in reports[:3]] == [2, 3, 3]
    marks = [dt.datetime.fromtimestamp(r.mark / 1e6, dt.timezone.utc).replace(tzinfo=None) for r in reports]
    assert marks == [at(10, 5), at(10, 13), at(10, 21), at(10, 21)]
    routes = by_route(job.published())
    mm = routes[("Manhattan", "Manhattan")]
    assert (mm.total_trips, mm.avg_trip_distance, mm.avg_trip_duration_minutes, mm.avg_fare_amount) == (
        5, 2.00, 12.40, 20.00)
    assert (mm.most_used_taxi_company, mm.payment_methods) == ("Uber", "Cash, Credit Card")
    assert mm.created_at == at(10, 20)
    assert routes[("Brooklyn", "Queens")].created_at == at(10, 10)
    assert ("Queens", "Queens") not in routes


def test_published_summary_merge_matches_hand_worked_figures(spark):
    trips = trip_rows(spark, HISTORY)
    store = refresh.summary_store(spark, new_work_dir(spark, "test-published"))
    first = refresh.refresh_route_summary(as_of(trips, RUNS[0]), store, run_at=RUNS[0])
    mm = by_route(store.read())[("Manhattan", "Manhattan")]
    assert (mm.total_trips, mm.avg_trip_distance, mm.avg_trip_duration_minutes, mm.avg_fare_amount) == (
        3, 1.67, 10.67, 16.67)
    second = refresh.refresh_route_summary(as_of(trips, RUNS[1]), store, run_at=RUNS[1])
    assert first.ran and second.ran
    mm = by_route(store.read())[("Manhattan", "Manhattan")]
    assert (mm.total_trips, mm.avg_trip_distance, mm.avg_trip_duration_minutes, mm.avg_fare_amount) == (
        5, 2.01, 12.40, 20.01)
    assert (mm.most_used_taxi_company, mm.payment_methods) == ("Lyft", "Cash, Credit Card")
    assert store.read().count() == 3


def test_rounded_merge_drifts_where_exact_state_does_not(spark):
    # 1,000 trips averaging 10.00, then one-trip batches at 14.00
    frame = spark.createDataFrame([(10.00, 1000)], "avg double, n long")
    for _ in range(5):
        frame = frame.select(
            merged_average(F.col("avg"), F.col("n"), F.lit(14.00), F.lit(1)).alias("avg"),
            (F.col("n") + 1).alias("n"),
        )
    assert frame.first().avg == 10.00


def test_rounding_is_half_away_from_zero(spark):
    frame = spark.createDataFrame([(0.125,), (-0.125,), (2.5,), (None,)], "x double")
    got = [r[0] for r in frame.select(round_half_away(F.col("x"), 2)).collect()]
    assert got == [0.13, -0.13, 2.5, None]


def test_averages_of_more_than_two_decimals_are_exact(spark):
    row = lambda i, miles, fare: (i, at(10, i), "Queens", "Queens", miles, 10, fare, "Cash", "Via", "standard", "completed")
    rows = [row(i, miles, fare) for i, (miles, fare) in enumerate([(1.004, "-2.004"), (1.004, "-2.004"), (1.004, "-2.004"), (1.009, "-2.009")])]
    summary = summarize_routes(trip_rows(spark, rows)).first()
    assert (summary.avg_trip_distance, summary.avg_fare_amount) == (1.01, -2.01)


NAMES = ["Manhattan", "Brooklyn", None]
COMPANIES = ["Uber", "Lyft", None]


@settings(max_examples=4, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(NAMES), st.sampled_from(NAMES), st.integers(1, 999), st.sampled_from(COMPANIES),
            st.sampled_from(["completed", "cancelled", "Completed"]), st.sampled_from(["12.34", "n/a", " 5 ", None]),
        ),
        min_size=1,
        max_size=30,
    ),
    st.lists(st.integers(0, 29), min_size=1, max_size=3),
)
def test_any_split_into_runs_gives_the_one_shot_summary(spark, trips, cuts):
    rows = [
        (i + 1, DAY + dt.timedelta(minutes=i), pu, do, cents / 100, cents % 60, fare, "Cash", company, "standard", status)
        for i, (pu, do, cents, company, status, fare) in enumerate(trips)
    ]
    frame = trip_rows(spark, rows)
    job = refresh.IncrementalSummary(spark, new_work_dir(spark, "test-split"))
    for cut in sorted(set(cuts)) + [len(rows)]:
        job.run(as_of(frame, DAY + dt.timedelta(minutes=cut)), run_at=DAY)
    values = [c for c in job.published().columns if c != "created_at"]
    expect = sorted(map(tuple, summarize_routes(frame).select(values).collect()), key=repr)
    assert sorted(map(tuple, job.published().select(values).collect()), key=repr) == expect


def test_crash_before_commit_leaves_no_trace(spark):
    trips = trip_rows(spark, HISTORY)
    store = refresh.summary_store(spark, new_work_dir(spark, "test-crash"))
    refresh.refresh_route_summary(as_of(trips, RUNS[0]), store, run_at=RUNS[0])
    before = sorted(map(tuple, store.read().collect()), key=repr)
    # a run that wrote its files but died before its marker
    store.stage(summarize_routes(trips))
    assert store.latest()["version"] == 0
    assert sorted(map(tuple, store.read().collect()), key=repr) == before
    # running again gives what an unbroken run gives
    refresh.refresh_route_summary(as_of(trips, RUNS[1]), store, run_at=RUNS[1])
    clean = refresh.summary_store(spark, new_work_dir(spark, "test-clean"))
    refresh.refresh_route_summary(as_of(trips, RUNS[0]), clean, run_at=RUNS[0])
    refresh.refresh_route_summary(as_of(trips, RUNS[1]), clean, run_at=RUNS[1])
    assert sorted(map(tuple, store.read().collect()), key=repr) == sorted(map(tuple, clean.read().collect()), key=repr)


def test_next_run_publishes_a_state_left_unpublished(spark):
    from cabmeter.functions.clock import run_stamp
    from cabmeter.operators.route_state import merge_states, publish_state, trip_state

    trips = trip_rows(spark, HISTORY)
    job = refresh.IncrementalSummary(spark, new_work_dir(spark, "test-publish"))
    job.run(as_of(trips, RUNS[0]), run_at=RUNS[0])
    # the state of run 2 committed, then the process died before publishing
    info = job.state.latest()
    delta = trip_state(as_of(trips, RUNS[1]).where(F.col("created_at") > F.lit(RUNS[0])), run_stamp(RUNS[1]))
    job.state.commit(merge_states(job.state.read(info), delta), {"mark": info["mark"] + 1})
    assert job.summary.latest()["state_version"] == 0
    report = job.run(as_of(trips, RUNS[0]), run_at=RUNS[1])
    assert not report.ran
    assert job.summary.latest()["state_version"] == 1
    values = [c for c in job.published().columns if c != "created_at"]
    expect = publish_state(job.state.read()).select(values)
    assert sorted(map(tuple, job.published().select(values).collect()), key=repr) == sorted(
        map(tuple, expect.collect()), key=repr
    )


def test_safety_lag_catches_a_late_commit(spark):
    lag = dt.timedelta(minutes=5)
    early = HISTORY[:3]
    # trip 4 lands after the 10:10 run although its created_at is 10:04
    late = HISTORY[3:4]
    job = refresh.IncrementalSummary(spark, new_work_dir(spark, "test-lag"))
    first = job.run(trip_rows(spark, early), run_at=RUNS[0], safety_lag=lag)
    assert first.mark == int(at(10, 3).replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    job.run(trip_rows(spark, early + late), run_at=RUNS[1], safety_lag=lag)
    routes = by_route(job.published())
    assert routes[("Brooklyn", "Queens")].total_trips == 1
    assert routes[("Manhattan", "Manhattan")].total_trips == 3
