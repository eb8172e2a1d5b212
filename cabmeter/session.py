"""Session settings and the shared working folder.

Jobs that write (trip store appends, summary snapshots, stream state)
need a folder every executor can reach.  They take it from the
session's ``spark.checkpoint.dir`` so that a cluster's shared storage is
used; only a local-mode session without that setting gets a fresh
private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution to coalesce the
# small post-aggregation shuffles and split skewed join partitions, and
# UTC as the session zone so timestamps print as stored.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "cabmeter",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new private folder,
    registered as its checkpoint folder.  On a cluster the setting is
    required, since a machine-local folder would not be seen by other
    executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="cabmeter-")
    sc.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/cabmeter/{purpose}-{uuid.uuid4().hex[:12]}"
