import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabmeter.plans import storage_jobs as sj
from cabmeter.plans.route_reports import route_summary
from cabmeter.schemas import STORED_TRIP_COLUMNS, TRIP_COLUMNS
from cabmeter.session import new_work_dir
from cabmeter.sources.store import TripStore
from tests.sql_check import assert_matches_sql

CASES = [
    (sj.refresh_route_summary, sj.REFRESH_ROUTE_SUMMARY_SQL),
    (sj.bootstrap_route_summary, sj.BOOTSTRAP_ROUTE_SUMMARY_SQL),
    (sj.write_summary, sj.WRITE_SUMMARY_SQL),
    (sj.ingest_priced_trips, sj.INGEST_PRICED_TRIPS_SQL),
    (sj.rebuild_summary_history, sj.REBUILD_SUMMARY_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_append_trips_stamps_and_numbers(spark, odd_dir):
    stored = sj.append_trips(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/taxi_rides.parquet")
    assert stored.columns == STORED_TRIP_COLUMNS
    assert stored.count() == raw.count()
    assert stored.select("trip_id").distinct().count() == raw.count()
    assert stored.where(F.col("trip_id").isNull()).count() == 0
    stamps = {r[0] for r in stored.select("created_at").distinct().collect()}
    assert stamps == {dt.datetime(2026, 4, 1)}
    # the 18 trip values are unchanged, repeats included
    assert stored.select(*TRIP_COLUMNS).exceptAll(raw.select(*TRIP_COLUMNS)).count() == 0
    assert raw.select(*TRIP_COLUMNS).exceptAll(stored.select(*TRIP_COLUMNS)).count() == 0


def test_trip_store_batches_commit_once_and_ids_stay_new(spark, small_dir):
    store = TripStore(spark, new_work_dir(spark, "test-store"))
    batch = spark.read.parquet(f"{small_dir}/taxi_rides.parquet").select(*TRIP_COLUMNS)
    assert store.append(batch, "b1") is True
    first = store.read().count()
    assert store.append(batch, "b1") is False
    assert store.read().count() == first
    assert store.append(batch.limit(10), "b2") is True
    ids = store.read().select("trip_id")
    assert ids.count() == first + 10 == ids.distinct().count()


def test_refresh_stops_without_new_trips_and_replays_change_nothing(spark, small_dir):
    from cabmeter.plans import refresh
    from cabmeter.sources.tables import read_trips

    store = refresh.summary_store(spark, new_work_dir(spark, "test-refresh"))
    trips = read_trips(spark, f"{small_dir}/taxi_rides.parquet")
    first = refresh.refresh_route_summary(trips, store)
    assert first.ran and first.version == 0
    again = refresh.refresh_route_summary(trips, store)
    assert not again.ran and store.latest()["version"] == 0
    mark = spark.read.parquet(f"{small_dir}/taxi_rides.parquet").agg(F.max(F.unix_micros("created_at"))).first()[0]
    assert first.mark == mark
    assert first.output_routes == store.read().count()


def test_bootstrap_on_empty_trips_gives_empty_summary(spark, small_dir):
    from cabmeter.plans import refresh
    from cabmeter.sources.tables import read_trips

    store = refresh.summary_store(spark, new_work_dir(spark, "test-empty"))
    trips = read_trips(spark, f"{small_dir}/taxi_rides.parquet").where("false")
    report = refresh.refresh_route_summary(trips, store)
    assert not report.ran
    summary = store.read()
    assert summary.count() == 0 and summary.columns == route_summary(spark, small_dir).columns


def test_trip_store_reads_only_batches_after_a_mark(spark, small_dir):
    store = TripStore(spark, new_work_dir(spark, "test-since"))
    batch = spark.read.parquet(f"{small_dir}/taxi_rides.parquet").select(*TRIP_COLUMNS).limit(5)
    early = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    store.append(batch, "early", early)
    store.append(batch, "late", late)
    mark = int(early.timestamp() * 1_000_000)
    assert store.read().count() == 10
    assert store.read(since_micros=mark).count() == 5
    assert store.read(since_micros=mark).where(F.col("created_at") <= F.lit(early)).count() == 0


def test_adopting_a_summary_table_in_place(spark, odd_dir):
    from cabmeter.plans import refresh

    location = f"{odd_dir}/processed_rides.parquet"
    store = refresh.summary_store(spark, new_work_dir(spark, "test-adopt"))
    info = refresh.adopt_summary(store, location)
    stored = spark.read.parquet(location)
    assert store.read().count() == stored.count()
    mark = stored.agg(F.max(F.unix_micros("created_at"))).first()[0]
    assert info["mark"] == mark
    with pytest.raises(RuntimeError):
        store.adopt(location)
    missing = refresh.summary_store(spark, new_work_dir(spark, "test-adopt"))
    assert refresh.adopt_summary(missing, new_work_dir(spark, "no-such-table")) == {}
    assert missing.latest() is None


def test_snapshot_versions_across_marker_folders(spark):
    from cabmeter.sources.store import SnapshotStore

    store = SnapshotStore(spark, new_work_dir(spark, "test-shards"), spark.range(1).schema)
    store.SHARD = 2
    for i in range(5):
        store.commit(spark.range(i, i + 1), {"n": i})
    assert store.latest()["version"] == 4 and store.latest()["n"] == 4
    assert [r.id for r in store.read().collect()] == [4]


def test_compacted_store_holds_the_same_trips(spark, small_dir):
    store = TripStore(spark, new_work_dir(spark, "test-compact"))
    batch = spark.read.parquet(f"{small_dir}/taxi_rides.parquet").select(*TRIP_COLUMNS)
    first = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    second = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    store.append(batch.limit(20), "a", first)
    store.append(batch.limit(30), "b", second)
    compacted = store.compact_into(new_work_dir(spark, "test-compacted"))
    assert compacted.read().exceptAll(store.read()).count() == 0
    assert store.read().exceptAll(compacted.read()).count() == 0
    mark = int(first.timestamp() * 1_000_000)
    assert compacted.read(since_micros=mark).where(F.col("created_at") > F.lit(first)).count() == 30
    assert compacted.read(since_micros=int(second.timestamp() * 1_000_000)).count() == 0
    # new appends keep ids above every compacted id
    compacted.append(batch.limit(5), "c", second)
    ids = compacted.read().select("trip_id")
    assert ids.distinct().count() == ids.count() == 55
