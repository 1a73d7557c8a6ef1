"""Spark session settings and the shared work location.

Jobs that must persist intermediate or final tables write under the folder the
cluster names in ``spark.checkpoint.dir``; the same folder backs
``DataFrame.checkpoint()``. On a local master with no such setting (tests,
laptops) a fresh folder is created once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is designed around: adaptive execution
# (runtime re-planning, partition coalescing, skewed-join splitting), UTC
# session time, and streaming state kept in RocksDB (off-heap, spills to local
# disk, so large deduplication state does not live on the JVM heap).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "geomart",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads the session's checkpoint directory. Only a local master may fall
    back to a fresh temporary folder; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="geomart-checkpoints-"))
    return sc.getCheckpointDir()


def lasting_dir(spark: SparkSession) -> str:
    """The shared folder for tables that later applications read: the one that the
    cluster names in ``spark.checkpoint.dir``. Where that is unset (tests, laptops) it
    is the session's own, and such tables last as long as the session."""
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used location for one job's output under the shared folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/geomart/{name}/{uuid.uuid4().hex}"


def run_concurrently(tasks, max_workers: int = 4) -> list:
    """Run independent Spark actions from a few driver threads and return their
    results in order. Small tables then share the cluster instead of each
    leaving most of it idle; an error in any task is raised."""
    from concurrent.futures import ThreadPoolExecutor
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
