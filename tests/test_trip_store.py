"""Compaction in place, followers of the commit log, and writers that race for one name."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from cabmeter.operators.route_summary import summarize_routes
from cabmeter.plans import refresh
from cabmeter.plans import storage_jobs as sj
from cabmeter.session import new_work_dir
from cabmeter.sources.store import SharedFiles, TripStore
from cabmeter.sources.tables import read_trips
from cabmeter.streaming.jobs import start_summary_stream
from tests.sql_check import assert_matches_sql

DAY = dt.datetime(2026, 4, 1, 8, tzinfo=dt.timezone.utc)
TODAY = dt.date(2026, 4, 3)


@pytest.fixture(scope="module")
def trips(spark, small_dir):
    return read_trips(spark, f"{small_dir}/taxi_rides.parquet").limit(60).cache()


def filled(spark, trips, name):
    """Three batches on the first of April, one on the second, one today."""
    store = TripStore(spark, new_work_dir(spark, name))
    for i, hours in enumerate((0, 1, 2, 24, 48)):
        assert store.append(trips.where(F.col("trip_id") % 5 == i), f"b{i}", DAY + dt.timedelta(hours=hours))
    return store


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_compaction_keeps_every_row_once(spark, trips):
    store = filled(spark, trips, "test-compact")
    before = rows(store.read())
    assert store.compact(TODAY) == {"days": 2, "batches": 4}
    assert rows(store.read()) == before
    assert [len(part) for part in store._parts()] == [2, 1]  # two days, and today's batch
    assert store.compact(TODAY) == {"days": 0, "batches": 0}
    assert store.days.latest()["version"] == 0
    assert not store.append(trips, "b1", DAY)  # merged batches are still refused
    assert rows(store.read()) == before
    late = int((DAY + dt.timedelta(hours=30)).timestamp() * 1_000_000)
    assert store.read(since_micros=late).count() == trips.where("trip_id % 5 = 4").count()


def test_late_batches_join_their_day(spark, trips):
    store = filled(spark, trips, "test-late-day")
    store.compact(TODAY)
    assert store.append(trips.limit(7), "late", DAY)
    expected = rows(store.read())
    assert len(expected) == trips.count() + 7
    assert store.compact(TODAY) == {"days": 1, "batches": 1}
    assert rows(store.read()) == expected
    assert len(store._parts()[0]) == 2


def test_a_failed_or_overtaken_compaction_changes_nothing(spark, trips, monkeypatch):
    store = filled(spark, trips, "test-compact-fails")
    expected = rows(store.read())

    def crash(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as patched:
        patched.setattr(store.days, "commit_facts", crash)
        with pytest.raises(OSError):
            store.compact(TODAY)
    assert rows(store.read()) == expected
    other, commit = TripStore(spark, store.root), store.days.commit_facts

    def overtaken(facts, base):
        other.append(trips.limit(3), "meanwhile", DAY)
        other.compact(TODAY)
        return commit(facts, base)

    monkeypatch.setattr(store.days, "commit_facts", overtaken)
    with pytest.raises(RuntimeError, match="another run"):
        store.compact(TODAY)
    assert store.read().count() == len(expected) + 3


def test_summaries_follow_commits_across_a_compaction(spark, trips):
    store = filled(spark, trips, "test-follow-compact")
    work = new_work_dir(spark, "test-followers")
    streamed, run = refresh.IncrementalSummary(spark, f"{work}/stream"), refresh.IncrementalSummary(spark, f"{work}/run")
    table = refresh.summary_store(spark, f"{work}/refresh")
    values = [c for c in table.schema.fieldNames() if c != "created_at"]

    def follow():
        start_summary_stream(spark, store.root, streamed, f"{work}/checkpoint", available_now=True).awaitTermination()
        run.run(store)
        refresh.refresh_route_summary(store, table)
        expected = rows(summarize_routes(store.read()).select(values))
        assert rows(streamed.published().select(values)) == rows(run.published().select(values)) == expected
        counts = ["pickup_borough", "dropoff_borough", "total_trips"]
        assert rows(table.read().select(counts)) == rows(summarize_routes(store.read()).select(counts))

    follow()
    store.compact(TODAY)
    assert not run.run(store).ran
    follow()
    # Stamped before everything else and committed after all runs.
    assert store.append(trips.limit(20), "an hour late", DAY - dt.timedelta(hours=1))
    follow()
    with pytest.raises(RuntimeError, match="follows the commits"):
        run.run(store.read())
    with pytest.raises(RuntimeError, match="follows the commits"):
        run.run(TripStore(spark, f"{work}/another"))


def test_lists_of_folded_batches_are_merged(spark, trips, monkeypatch):
    monkeypatch.setattr(refresh, "COMMIT_LISTS", 2)
    store = TripStore(spark, new_work_dir(spark, "test-lists"))
    job = refresh.IncrementalSummary(spark, new_work_dir(spark, "test-lists"))
    for i in range(4):
        store.append(trips.limit(5), f"b{i}", DAY)
        assert job.run(store).new_trips == 5
    assert len(job.state.latest()["commits"]) == 2
    assert not job.run(store).ran


def test_a_summary_kept_by_marks_goes_on_with_a_store(spark, trips):
    job = refresh.IncrementalSummary(spark, new_work_dir(spark, "test-switch"))
    store = TripStore(spark, new_work_dir(spark, "test-switch"))
    store.append(trips, "old", keep_ids=True, keep_stamps=True)
    job.run(trips)
    store.append(trips.limit(9), "new", DAY)
    assert job.run(store).new_trips == 9


def test_one_of_many_writers_gets_the_name(spark):
    files = SharedFiles(spark, new_work_dir(spark, "test-race"))
    files.create_once("other.json", "x")
    with ThreadPoolExecutor(8) as pool:
        for name in range(20):
            won = list(pool.map(lambda i, name=name: files.create_once(f"{name}.json", str(i)), range(8)))
            assert won.count(True) == 1
            assert files.read_text(f"{name}.json") == str(won.index(True))
    assert len(files.list_names("")) == 21


def test_ingesting_twice_counts_once(spark, small_dir, trips):
    store = TripStore(spark, new_work_dir(spark, "test-ingest"))
    job = refresh.IncrementalSummary(spark, new_work_dir(spark, "test-ingest"))
    requests = spark.read.parquet(f"{small_dir}/ride_requests.parquet").limit(30)
    first = refresh.ingest_and_refresh(requests, store, job, "morning", DAY)
    assert (first.ran, first.new_trips) == (True, 30)
    again = refresh.ingest_and_refresh(requests, store, job, "morning", DAY)
    assert not again.ran and again.busiest_routes == first.busiest_routes
    assert first.busiest_routes[0]["rank"] == 1


def test_ingest_and_refresh_matches_sql_on_odd_rows(spark, odd_dir):
    assert_matches_sql(sj.ingest_and_refresh_summary(spark, odd_dir), odd_dir, sj.INGEST_AND_REFRESH_SUMMARY_SQL)


def test_withdrawing_a_batch_leaves_no_trace(spark, trips, monkeypatch):
    store = filled(spark, trips, "test-withdraw")
    run = refresh.IncrementalSummary(spark, new_work_dir(spark, "test-withdraw"))
    table = refresh.summary_store(spark, new_work_dir(spark, "test-withdraw"))
    run.run(store)
    refresh.refresh_route_summary(store, table)
    store.compact(TODAY)
    everything = rows(store.read())
    values = [c for c in run.published().columns if c != "created_at"]
    whole, rest = rows(run.published().select(values)), trips.where("trip_id % 5 <> 1")

    with monkeypatch.context() as patched:  # the store is done, the summary is not
        patched.setattr(run, "run", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.withdraw_batch(store, run, "b1")
    for attempt in range(2):
        report = refresh.withdraw_batch(store, run, "b1")
        assert report.rows == 0 and (report.routes_changed > 0) == (attempt == 0)
        assert rows(run.published().select(values)) == rows(summarize_routes(rest).select(values))
    assert store.read().count() == rest.count()
    assert refresh.withdraw_batch(store, run, "no such batch") == refresh.WithdrawalReport(0, 0)
    refresh.refresh_route_summary(store, table)
    assert rows(table.read().select(values[:3])) == rows(summarize_routes(rest).select(values[:3]))

    assert store.compact(TODAY)["days"] == 1 and store.read().count() == rest.count()
    assert store.append(trips.where("trip_id % 5 = 1"), "b1", DAY + dt.timedelta(hours=1))
    assert not store.append(trips, "b1", DAY)
    run.run(store)
    assert rows(run.published().select(values)) == whole
    without_ids = lambda found: sorted((row[:-1] for row in found), key=repr)
    assert without_ids(rows(store.read())) == without_ids(everything)
    assert refresh.withdraw_batch(store, run, "b1").rows == trips.where("trip_id % 5 = 1").count()
