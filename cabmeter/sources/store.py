"""Append-only trip store and versioned snapshots on shared storage.

Parquet has no transactions, so both stores write data into a new folder
and then commit it with a small marker file; readers only see folders
named by a marker.  A crash before the marker leaves an unreferenced
folder and no visible change, and committing the same batch twice is
refused, which makes every write safe to retry.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.functions.clock import run_stamp
from cabmeter.schemas import STORED_TRIP_COLUMNS, STORED_TRIP_SCHEMA, TRIP_COLUMNS


class SharedFiles:
    """Marker files on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self.root = root.rstrip("/")
        self.fs = self._path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, relative: str) -> bool:
        return self.fs.exists(self._path(f"{self.root}/{relative}"))

    def list_names(self, relative: str) -> list[str]:
        folder = self._path(f"{self.root}/{relative}")
        if not self.fs.exists(folder):
            return []
        return [status.getPath().getName() for status in self.fs.listStatus(folder)]

    def read_text(self, relative: str) -> str:
        stream = self.fs.open(self._path(f"{self.root}/{relative}"))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def size(self, relative: str) -> int:
        """Bytes below a folder."""
        return self.fs.getContentSummary(self._path(f"{self.root}/{relative}")).getLength()

    def create_once(self, relative: str, text: str) -> bool:
        """Write a file whole under its final name unless it already exists.

        The text goes to a hidden file first and then gets its final name, so
        a reader never sees a partial marker.  Of several writers of one name
        exactly one succeeds; the others get False.
        """
        final = self._path(f"{self.root}/{relative}")
        if self.fs.exists(final):
            return False
        staging = self._path(f"{final.getParent().toString()}/.{uuid.uuid4().hex}.tmp")
        stream = self.fs.create(staging, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        try:
            return self._name(staging, final)
        finally:
            self.fs.delete(staging, False)

    def _name(self, staging, final) -> bool:
        """Give a file a name that is still free.

        HDFS refuses to rename onto an existing file.  Local file systems
        would replace it, but refuse to link to an existing name.
        """
        if self.fs.getUri().getScheme() != "file":
            return bool(self.fs.rename(staging, final))
        link = self._jvm.java.nio.file.Files.createLink
        local = lambda path: self._jvm.java.io.File(path.toUri().getPath()).toPath()
        try:
            link(local(final), local(staging))
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
                raise
            return False
        return True


def _marker_names(files: SharedFiles, folder: str) -> list[str]:
    return sorted(
        name for name in files.list_names(folder) if name.endswith(".json") and not name.startswith(".")
    )


class VersionLog:
    """Numbered versions of a set of facts; readers take the newest committed one."""

    VERSIONS = "_versions"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = SharedFiles(spark, self.root)

    # Version markers are filed in folders of a thousand, so finding the
    # newest lists the folder names and one folder, however long the history.
    SHARD = 1000

    def _marker_path(self, version: int) -> str:
        return f"{self.VERSIONS}/{version // self.SHARD:09d}/{version:012d}.json"

    def latest(self) -> dict | None:
        shards = sorted(n for n in self.files.list_names(self.VERSIONS) if n.isdigit())
        for shard in reversed(shards):
            names = _marker_names(self.files, f"{self.VERSIONS}/{shard}")
            if names:
                return json.loads(self.files.read_text(f"{self.VERSIONS}/{shard}/{names[-1]}"))
        return None

    def commit_facts(self, facts: dict, base: int | None = None) -> dict:
        """Make ``facts`` the current version.

        ``base`` is the version that the run started from (-1: none); if
        another run has committed since, this one is refused.
        """
        current = self.latest()
        if base is not None and base != (-1 if current is None else current["version"]):
            raise RuntimeError(f"another run committed to {self.root} since version {base}")
        info = {"version": 0 if current is None else current["version"] + 1} | facts
        if not self.files.create_once(self._marker_path(info["version"]), json.dumps(info)):
            raise RuntimeError(f"another writer committed version {info['version']} of {self.root}")
        return info


class SnapshotStore(VersionLog):
    """Numbered snapshots of one table.

    Each commit can carry extra facts (such as a high-water mark or the id
    of the batch that produced it) that are committed together with it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        super().__init__(spark, root)
        self.schema = schema

    def read(self, info: dict | None = None) -> DataFrame:
        info = info if info is not None else self.latest()
        if info is None:
            return self.spark.createDataFrame([], self.schema)
        location = info["external"] if "external" in info else f"{self.root}/{info['data']}"
        return self.spark.read.schema(self.schema).parquet(location)

    def adopt(self, location: str, facts: dict | None = None) -> dict:
        """Make an existing Parquet table the first snapshot, in place.

        Nothing is copied and the table is never written to; later
        snapshots are new folders inside the store.
        """
        if self.latest() is not None:
            raise RuntimeError(f"{self.root} already holds snapshots")
        info = {"version": 0, "data": None, "external": location}
        info.update(facts or {})
        if not self.files.create_once(self._marker_path(0), json.dumps(info)):
            raise RuntimeError(f"another writer committed version 0 of {self.root}")
        return info

    def stage(self, frame: DataFrame, partitions: int | None = None) -> str:
        """Write ``frame`` into a new, not yet visible folder; returns its name."""
        data = f"data/{uuid.uuid4().hex}"
        out = frame.select(self.schema.fieldNames())
        if partitions:
            out = out.coalesce(partitions)
        out.write.parquet(f"{self.root}/{data}")
        return data

    def commit_staged(self, data: str, facts: dict | None = None, base: int | None = None) -> dict:
        """Make a staged folder the current snapshot, with ``facts`` beside it; ``base`` as in ``commit_facts``."""
        return self.commit_facts({"data": data} | (facts or {}), base)

    def commit(self, frame: DataFrame, facts: dict | None = None, partitions: int | None = None, base: int | None = None) -> dict:
        """Write ``frame`` as the next snapshot and make it the current one."""
        return self.commit_staged(self.stage(frame, partitions), facts, base)


# What a trip store's marker file says about its batch.
MARKER = "batch_id string, data string, rows long, next_id long, max_stamp long"


def is_trip_store(spark: SparkSession, path: str) -> bool:
    return SharedFiles(spark, path).exists(TripStore.BATCHES)


def _day_of(stamp_micros: int) -> str:
    return datetime.fromtimestamp(stamp_micros // 1_000_000, timezone.utc).date().isoformat()


class TripStore:
    """The insert-only trip table: batches appended whole, each at most once.

    Appends stamp ``created_at`` with the run time and, unless the batch
    brings its own ids, give every trip a new ``trip_id`` above all ids in
    the store.

    The markers in ``_batches`` are the log of all commits; they stay as they
    are, so streams and scheduled runs can follow them.  ``compact`` adds an
    index of closed days, each with one folder that stands for the batches
    whose ids are listed beside it.  Readers take these days and open the
    markers of the remaining batches only.

    ``withdraw`` takes a batch back out.  Its marker stays in the log; a second
    one says that readers must leave it out.  The batch can then be appended
    again, under a marker with the next attempt in its name.
    """

    BATCHES = "_batches"
    WITHDRAWN = "_withdrawn"
    COMPACTED = "_compacted"
    DAYS = "_days"
    FILE_BYTES = 256 << 20  # aimed at by compaction

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = SharedFiles(spark, self.root)
        self.days = VersionLog(spark, f"{self.root}/{self.DAYS}")

    def batch_ids(self) -> list[str]:
        """The names of all committed batches but those withdrawn, from their markers."""
        gone = set(_marker_names(self.files, self.WITHDRAWN))
        return [name.removesuffix(".json") for name in _marker_names(self.files, self.BATCHES) if name not in gone]

    def _attempt(self, batch_id: str) -> str:
        """The name that a batch has or would get now."""
        name, attempt = batch_id, 1
        while self.files.exists(f"{self.WITHDRAWN}/{name}.json"):
            attempt += 1
            name = f"{batch_id}~{attempt}"
        return name

    def _markers(self, ids: list[str] | None = None) -> list[dict]:
        """Markers of the given batches (or all), read by one Spark job."""
        if ids is None:
            ids = self.batch_ids()
        paths = [f"{self.root}/{self.BATCHES}/{name}.json" for name in ids]
        return [row.asDict() for row in self.spark.read.schema(MARKER).json(paths).collect()] if paths else []

    def _lines(self, relative: list[str]) -> list[str]:
        if not relative:
            return []
        return [row.value for row in self.spark.read.text([f"{self.root}/{name}" for name in relative]).collect()]

    def _parts(self, names: list[str] | None = None) -> tuple[list[dict], list[dict]]:
        """Compacted days, and the markers of batches outside them; together they
        hold every row of the given batches (or all) once.

        A day that holds a withdrawn batch does not count as compacted.
        """
        info = self.days.latest()
        days = info["days"] if info else []
        withdrawn = [name.removesuffix(".json") for name in _marker_names(self.files, self.WITHDRAWN)]
        affected = {_day_of(m["max_stamp"]) for m in self._markers(withdrawn)} if days else set()
        stale = [day["day"] for day in days if day["day"] in affected and set(self._lines([day["ids"]])) & set(withdrawn)]
        days = [day for day in days if day["day"] not in stale]
        inside = set(self._lines([day["ids"] for day in days]))
        return days, self._markers([name for name in (self.batch_ids() if names is None else names) if name not in inside])

    def _compacted_ids(self) -> DataFrame | None:
        """The ids of batches that came here inside a copy of another store."""
        found = [f"{self.root}/{self.COMPACTED}/{name}" for name in self.files.list_names(self.COMPACTED) if self.files.exists(f"{self.BATCHES}/{name}.json")]
        return self.spark.read.schema("batch_id string").option("recursiveFileLookup", "true").parquet(*found) if found else None

    def committed(self, batch_id: str) -> bool:
        if self.files.exists(f"{self.BATCHES}/{self._attempt(batch_id)}.json"):
            return True
        inside = self._compacted_ids()
        return inside is not None and not inside.where(F.col("batch_id") == batch_id).isEmpty()

    def read(self, since_micros: int | None = None, names: list[str] | None = None) -> DataFrame:
        """The committed trips; with ``since_micros``, only days and batches
        stamped after that mark are listed, so an increment never opens older
        files.  With ``names``, a list taken before, later batches are left out."""
        days, markers = self._parts(names)
        parts = days + markers
        if since_micros is not None:
            parts = [m for m in parts if m.get("max_stamp") is None or m["max_stamp"] > since_micros]
        return self._trips(parts)

    def read_batches(self, ids: list[str]) -> DataFrame:
        """The trips of some batches, as they were appended."""
        return self._trips(self._markers(ids))

    def _trips(self, parts: list[dict]) -> DataFrame:
        folders = [f"{self.root}/{m['data']}" for m in parts]
        if not folders:
            return self.spark.createDataFrame([], STORED_TRIP_SCHEMA)
        return self.spark.read.schema(STORED_TRIP_SCHEMA).parquet(*folders)

    def append(
        self,
        batch: DataFrame,
        batch_id: str,
        run_at: datetime | None = None,
        keep_ids: bool = False,
        keep_stamps: bool = False,
    ) -> bool:
        """Append the 18 trip columns of ``batch``; False if already committed.

        With ``keep_ids`` the batch's own ``trip_id`` column is kept, with
        ``keep_stamps`` its own ``created_at``.
        """
        if self.committed(batch_id):
            return False
        run_at = run_at or datetime.now(timezone.utc)
        if keep_ids:
            # No marker scan: a stream appending its own ids commits in time
            # independent of how many batches the store already holds.
            first_id = 1
            ids = F.col("trip_id").cast("long")
        else:
            days, markers = self._parts()
            first_id = max((m["next_id"] for m in days + markers), default=1)
            ids = F.lit(first_id) + F.monotonically_increasing_id()
        stamp = F.col("created_at") if keep_stamps else run_stamp(run_at)
        rows = batch.select(*TRIP_COLUMNS, stamp.alias("created_at"), ids.alias("trip_id")).select(STORED_TRIP_COLUMNS)
        data = f"data/batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.root}/{data}")
        # Counted from the written files: two columns, read once.
        written = self.spark.read.schema(STORED_TRIP_SCHEMA).parquet(f"{self.root}/{data}").agg(
            F.count(F.lit(1)).alias("rows"), F.max("trip_id").alias("max_id"), F.max(F.unix_micros("created_at")).alias("max_stamp")
        ).first()
        next_id = max(first_id, (written["max_id"] or 0) + 1)
        utc = run_at if run_at.tzinfo else run_at.replace(tzinfo=timezone.utc)
        max_stamp = written["max_stamp"] if written["max_stamp"] is not None else int(utc.timestamp() * 1_000_000)
        name = self._attempt(batch_id)
        marker = {"batch_id": name, "data": data, "rows": written["rows"], "next_id": next_id, "max_stamp": max_stamp}
        return self.files.create_once(f"{self.BATCHES}/{name}.json", json.dumps(marker))

    def withdraw(self, batch_id: str) -> int:
        """Take a batch out of the store; returns its number of rows, 0 if there is none (any more)."""
        found = self._markers([name for name in [self._attempt(batch_id)] if self.files.exists(f"{self.BATCHES}/{name}.json")])
        if found and self.files.create_once(f"{self.WITHDRAWN}/{found[0]['batch_id']}.json", json.dumps(found[0])):
            return found[0]["rows"]
        return 0

    def compact(self, today: date | None = None) -> dict:
        """Merge the batches of every closed UTC day into one; returns the
        number of ``days`` written and of ``batches`` merged.

        A batch belongs to the day of its newest stamp; days before ``today``
        are closed.  A batch that comes late for a compacted day is merged into
        it by the next call.  New folders only count once the index that names
        them is committed, so a reader sees every row once at any moment, a
        compaction that fails changes nothing, and of two at a time one is
        refused.  Replaced folders stay, as runs and streams that follow the
        log may still have to read them.
        """
        info = self.days.latest()
        days, markers = self._parts()
        kept = {day["day"]: day for day in days}
        closed = (today or datetime.now(timezone.utc).date()).isoformat()
        loose: dict[str, list[dict]] = {}
        for marker in markers:
            if marker["max_stamp"] is not None and _day_of(marker["max_stamp"]) < closed:
                loose.setdefault(_day_of(marker["max_stamp"]), []).append(marker)
        if not loose:
            return {"days": 0, "batches": 0}

        def merged(day: str) -> dict:
            parts = ([kept[day]] if day in kept else []) + loose[day]
            name = f"{day}-{uuid.uuid4().hex[:12]}"
            data = parts[0]["data"]
            if len(parts) > 1:
                files = -(-sum(self.files.size(part["data"]) for part in parts) // self.FILE_BYTES)
                data = f"data/day-{name}"
                self._trips(parts).coalesce(max(1, files)).write.parquet(f"{self.root}/{data}")
            ids = (self._lines([kept[day]["ids"]]) if day in kept else []) + [marker["batch_id"] for marker in loose[day]]
            self.files.create_once(f"{self.DAYS}/ids/{name}.txt", "\n".join(ids))
            sums = {"rows": sum(part["rows"] for part in parts)} | {key: max(part[key] for part in parts) for key in ("next_id", "max_stamp")}
            return {"day": day, "data": data, "ids": f"{self.DAYS}/ids/{name}.txt"} | sums

        with ThreadPoolExecutor(8) as pool:  # days are independent jobs
            written = {day["day"]: day for day in pool.map(merged, sorted(loose))}
        self.days.commit_facts({"days": list((kept | written).values())}, info["version"] if info else -1)
        return {"days": len(written), "batches": sum(map(len, loose.values()))}

    def compact_into(self, root: str, batch_id: str = "compacted") -> "TripStore":
        """Copy every committed trip, ids and stamps unchanged, into one batch
        of a new store at ``root``; this store is left as it is.  The new store
        still refuses the batches that the copy holds.

        Streams and runs that follow this store's log cannot go on with the
        copy; ``compact`` is for stores in use.
        """
        target = TripStore(self.spark, root)
        days, markers = self._parts()
        trips = self._trips(days + markers)
        data = f"data/batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        trips.write.parquet(f"{target.root}/{data}")
        written = self.spark.read.parquet(f"{target.root}/{data}").agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("trip_id").alias("max_id"),
            F.max(F.unix_micros("created_at")).alias("max_stamp"),
        ).first()
        next_id = max([m["next_id"] for m in days + markers] + [(written["max_id"] or 0) + 1])
        ids = self.spark.createDataFrame([(name,) for name in self.batch_ids()], "batch_id string")
        earlier = self._compacted_ids()
        ids = ids if earlier is None else ids.unionByName(earlier)
        ids.write.parquet(f"{target.root}/{self.COMPACTED}/{batch_id}/{uuid.uuid4().hex}")
        marker = {
            "batch_id": batch_id,
            "data": data,
            "rows": written["rows"],
            "next_id": next_id,
            "max_stamp": written["max_stamp"],
        }
        if not target.files.create_once(f"{target.BATCHES}/{batch_id}.json", json.dumps(marker)):
            raise RuntimeError(f"{root} already holds batch {batch_id}")
        return target
