"""The route-summary refresh jobs.

``refresh_route_summary`` is the ten-minute job over a stored summary of
rounded averages: it takes the stored snapshot's mark, summarises newer
completed trips, folds them in by route and replaces the snapshot.
``IncrementalSummary`` keeps an exact state instead, so any split of the
trips into runs publishes the same summary as one run over all of them.

Both read either a plain trip table or a ``TripStore``.  Of a table, a run
takes the rows stamped after the last run's mark.  Of a store, it takes the
batches that no run has folded in yet, whatever their stamps, so a batch
committed late is neither lost nor counted twice.

Both keep their snapshots in a ``SnapshotStore`` on shared storage: a run
writes new files and commits them with one marker, so a failed run
leaves the previous snapshot in place and can simply be repeated.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.operators import merge
from cabmeter.operators.enrichment import requests_to_trips
from cabmeter.operators.filters import COMPLETED, mark_literal, stored_mark, trips_since
from cabmeter.operators.route_state import STATE_SCHEMA, merge_states, publish_state, trip_state
from cabmeter.functions.clock import run_stamp
from cabmeter.operators.route_summary import summarize_routes, top_routes
from cabmeter.schemas import SUMMARY_SCHEMA
from cabmeter.sources.store import SnapshotStore, TripStore
from cabmeter.sources.tables import write_jdbc_snapshot


@dataclass
class RunReport:
    """What one run did; counts come from the committed snapshot."""

    ran: bool
    mark: int | None
    new_trips: int | None = 0
    new_completed_trips: int | None = 0
    output_routes: int | None = 0
    version: int | None = None
    busiest_routes: list[dict] | None = None


def summary_store(spark: SparkSession, root: str) -> SnapshotStore:
    return SnapshotStore(spark, root, SUMMARY_SCHEMA)


def adopt_summary(store: SnapshotStore, location: str) -> dict:
    """Take over an existing summary table (a Parquet path) as the store's
    first snapshot, in place; its newest stamp becomes the mark.  A missing
    table leaves the store empty, so the next run is a first run."""
    from cabmeter.sources.tables import path_exists, read_summary

    if not path_exists(store.spark, location):
        return {}
    return store.adopt(location, {"mark": stored_mark(read_summary(store.spark, location))})


def _lag_cap(run_at: datetime | None, safety_lag: timedelta | None) -> int | None:
    """Newest ``created_at`` a run may take: its start minus the safety lag."""
    if not safety_lag:
        return None
    start = run_at or datetime.now(timezone.utc)
    if start.tzinfo is None:
        start = start.replace(tzinfo=timezone.utc)
    return int((start - safety_lag).timestamp() * 1_000_000)


def increment_bounds(trips: DataFrame, mark: int | None, cap: int | None = None) -> dict:
    """Fix the upper end of this run's increment before reading it.

    One aggregate over the trips after the mark (only ``created_at`` and
    ``trip_status`` are read, and the mark is a pushed filter) gives the
    largest ``created_at`` (cancelled trips included) and the counts.  The
    run then reads exactly ``(mark, upper]``, so rows landing while it runs
    wait for the next run instead of being skipped by the new mark.  With a
    ``cap`` (run start minus a safety lag) the newest rows also wait, so a
    row committed late with an older ``created_at`` is still picked up.
    """
    candidates = trips_since(trips, mark)
    if cap is not None:
        candidates = candidates.where(F.col("created_at") <= mark_literal(cap))
    row = candidates.agg(
        F.max(F.unix_micros("created_at")).alias("upper"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("trip_status") == COMPLETED).alias("completed"),
    ).first()
    return {"upper": row["upper"], "rows": row["rows"], "completed": row["completed"]}


def trips_between(trips: DataFrame, mark: int | None, upper: int) -> DataFrame:
    """Trips with ``mark < created_at <= upper`` (both as epoch microseconds)."""
    return trips_since(trips, mark).where(F.col("created_at") <= mark_literal(upper))


@dataclass
class Increment:
    """The trips a run has to add, their counts, and what to commit beside the result.

    Routes in ``replaced`` are dropped from the stored summary first; all their trips are in ``trips``.
    """

    trips: DataFrame
    rows: int | None
    completed: int | None
    facts: dict
    replaced: DataFrame | None = None

    def base(self, stored: DataFrame) -> DataFrame:
        return stored if self.replaced is None else merge.without_routes_in(stored, self.replaced)


# Lists of folded batches are merged into one when a state names more than this many.
COMMIT_LISTS = 64


def _newer_rows(trips: DataFrame, info: dict, cap: int | None) -> Increment | None:
    """Rows of a table stamped after the mark."""
    if "follows" in info:
        raise RuntimeError(f"this summary follows the commits of {info['follows']}; hand over that trip store")
    bounds = increment_bounds(trips, info.get("mark"), cap)
    if bounds["upper"] is None:
        return None
    return Increment(trips_between(trips, info.get("mark"), bounds["upper"]), bounds["rows"], bounds["completed"], {"mark": bounds["upper"]})


def _newer_batches(trips: TripStore, info: dict, store: SnapshotStore) -> Increment | None:
    """Batches of a trip store that are not folded in yet, and routes of those withdrawn since.

    The ids of folded batches are kept in lists beside the snapshots; each run
    adds one.  A summary that was kept by marks so far goes on from its mark.
    """
    if info.get("follows", trips.root) != trips.root:
        raise RuntimeError(f"this summary follows the commits of {info['follows']}, not of {trips.root}")
    lists, names = info.get("commits", []), trips.batch_ids()
    folded = {name for part in lists for name in store.files.read_text(part).split("\n") if name}
    new, gone = [name for name in names if name not in folded], folded.difference(names)
    if not new and not gone:
        return None
    rows, replaced = trips.read_batches(new), None
    if "follows" not in info:
        rows = trips_since(rows, info.get("mark"))
    found = increment_bounds(rows, None)
    if found["upper"] is None and not gone:
        return None
    if gone:
        # Label lists and averages cannot be taken apart: routes of withdrawn batches are summarised anew.
        replaced = merge.route_keys(trips.read_batches(sorted(gone)))
        rows = merge.without_routes_in(rows, replaced).unionByName(merge.with_routes_in(trips.read(names=names), replaced))
    if len(lists) >= COMMIT_LISTS or gone:
        lists, new = [], names
    part = f"_commits/{uuid.uuid4().hex}.txt"
    store.files.create_once(part, "\n".join(new))
    marks = [mark for mark in (found["upper"], info.get("mark")) if mark is not None]
    facts = {"mark": max(marks, default=None), "follows": trips.root, "commits": [*lists, part]}
    return Increment(rows, found["rows"], found["completed"], facts, replaced)


def next_increment(
    trips: DataFrame | TripStore, info: dict | None, store: SnapshotStore, run_at: datetime | None = None, safety_lag: timedelta | None = None
) -> Increment | None:
    """What a run has to add to the snapshot described by ``info``, or None.

    ``safety_lag`` only matters for plain tables, see ``increment_bounds``.
    """
    if isinstance(trips, TripStore):
        return _newer_batches(trips, info or {}, store)
    return _newer_rows(trips, info or {}, _lag_cap(run_at, safety_lag))


def _publish(store: SnapshotStore, info: dict, target: tuple[str, str, dict]) -> None:
    """Write a snapshot to a database table unless that has been done."""
    url, table, properties = target
    name = hashlib.sha256(f"{url} {table}".encode()).hexdigest()[:16]
    done = f"_published/{name}/{info['version']:012d}.json"
    if not store.files.exists(done):
        write_jdbc_snapshot(store.read(info), url, table, properties)
        store.files.create_once(done, "{}")


def refresh_route_summary(
    trips: DataFrame | TripStore,
    store: SnapshotStore,
    run_at: datetime | None = None,
    jdbc_target: tuple[str, str, dict] | None = None,
    safety_lag: timedelta | None = None,
) -> RunReport:
    """One refresh run.  Stops without writing when there is no new trip;
    otherwise merges the increment into the newest stored row of each route
    (label lists as sorted sets) and replaces the snapshot.

    The new mark is the largest ``created_at`` read, cancelled trips
    included, fixed by one small aggregate before the increment is read.
    With ``jdbc_target`` (url, table, properties) the snapshot is also
    published to a database; a run first repeats a publication that failed.
    """
    info = store.latest()
    mark = info.get("mark") if info else None
    if info and jdbc_target:
        _publish(store, info, jdbc_target)
    new = next_increment(trips, info, store, run_at, safety_lag)
    if new is None:
        return RunReport(ran=False, mark=mark)
    increment = summarize_routes(new.trips, run_at)
    stored = new.base(merge.latest_rows(store.read(info)))
    folded = merge.upsert_summary(stored, increment, run_at, distinct_lists=True, dedupe_untouched=True)
    committed = store.commit(
        folded,
        new.facts | {"new_trips": new.rows, "new_completed_trips": new.completed},
        base=info["version"] if info else -1,
    )
    snapshot = store.read(committed)
    if jdbc_target:
        _publish(store, committed, jdbc_target)
    return RunReport(
        ran=True,
        mark=committed["mark"],
        new_trips=committed["new_trips"],
        new_completed_trips=committed["new_completed_trips"],
        output_routes=snapshot.count(),
        version=committed["version"],
    )


class IncrementalSummary:
    """An exact route summary kept current by repeated runs.

    The state (one row per route and company, with exact sums) and its
    mark are committed together; the published summary is derived from a
    committed state and records which state version it shows, so a run
    interrupted between the two is completed by the next one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.state = SnapshotStore(spark, f"{root.rstrip('/')}/state", STATE_SCHEMA)
        self.summary = SnapshotStore(spark, f"{root.rstrip('/')}/summary", SUMMARY_SCHEMA)

    def published(self) -> DataFrame:
        return self.summary.read()

    def publish(self) -> dict | None:
        """Publish the newest committed state unless it is already published."""
        state = self.state.latest()
        if state is None:
            return None
        shown = self.summary.latest()
        if shown is not None and shown.get("state_version") == state["version"]:
            return shown
        return self.summary.commit(
            publish_state(self.state.read(state)), {"state_version": state["version"]}
        )

    def run(
        self,
        trips: DataFrame | TripStore,
        run_at: datetime | None = None,
        batch_id: int | None = None,
        safety_lag: timedelta | None = None,
        feed: str | None = None,
    ) -> RunReport:
        """Fold new trips into the state and publish.

        With ``batch_id`` (as a stream supplies) a batch already committed
        is skipped, so a replayed batch is counted once.  Batch numbers and
        marks only mean something to the feed they come from, so a state
        belongs to its first one: scheduled runs, or the stream named by
        ``feed``.  Any other is refused and the state stays as it is.
        """
        self.publish()
        info = self.state.latest()
        owner = "scheduled runs" if batch_id is None else f"stream {feed or ''}".strip()
        if info is not None and info.get("owner", owner) != owner:
            raise RuntimeError(f"{self.state.root} belongs to {info['owner']}, not to {owner}")
        mark = info.get("mark") if info else None
        if batch_id is not None:
            # A stream's checkpoint already bounds the input; only a replay
            # of the last committed batch has to be recognised.
            if info is not None and info.get("batch_id", -1) >= batch_id:
                return RunReport(ran=False, mark=mark)
            new = Increment(trips, None, None, {"mark": mark})
        else:
            new = next_increment(trips, info, self.state, run_at, safety_lag)
            if new is None:
                return RunReport(ran=False, mark=mark)
        delta = trip_state(new.trips, run_stamp(run_at))
        data = self.state.stage(merge_states(new.base(self.state.read(info)), delta) if info else delta)
        facts = new.facts | {"owner": owner}
        if batch_id is not None:
            facts["batch_id"] = batch_id
        committed = self.state.commit_staged(data, facts, info["version"] if info else -1)
        shown = self.publish()
        return RunReport(
            ran=True,
            mark=committed["mark"],
            new_trips=new.rows,
            new_completed_trips=new.completed,
            # counted for scheduled runs; a stream's micro-batches skip the extra job
            output_routes=self.summary.read(shown).count() if batch_id is None else None,
            version=committed["version"],
        )


def ingest_and_refresh(
    requests: DataFrame, trips: TripStore, summary: IncrementalSummary, batch_id: str, run_at: datetime | None = None
) -> RunReport:
    """Price requests, append them to the trip store as ``batch_id`` and bring
    the summary up to date with that store.

    Both halves can be repeated: a batch is appended once, and the summary
    takes every batch that it does not hold yet, whoever appended it.  The
    report closes with the five busiest routes of the committed summary.
    """
    trips.append(requests_to_trips(requests), batch_id, run_at, keep_ids=True)
    report = summary.run(trips, run_at)
    report.busiest_routes = [row.asDict() for row in top_routes(summary.published()).collect()]
    return report


@dataclass
class WithdrawalReport:
    rows: int
    routes_changed: int


def withdraw_batch(trips: TripStore, summary: IncrementalSummary, batch_id: str, run_at: datetime | None = None) -> WithdrawalReport:
    """Take a faulty batch out of the trip store and out of the summary.

    If it fails in between, running it again, or any later run of the summary,
    completes it.
    """
    before = summary.published()
    rows = trips.withdraw(batch_id)
    summary.run(trips, run_at)
    values = [column for column in before.columns if column != "created_at"]
    after = summary.published()
    changed = before.select(values).exceptAll(after.select(values)).unionByName(after.select(values).exceptAll(before.select(values)))
    return WithdrawalReport(rows, merge.route_keys(changed).count())
