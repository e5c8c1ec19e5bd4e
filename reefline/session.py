"""Session settings and the shared folder the jobs write to."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings a job of this package expects.  They are applied by
# ``build_session`` and are safe defaults for a cluster as well.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Image rows carry up to a few hundred KB of pixels; keep Arrow batches small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
    # Streaming deduplication keeps every key seen; RocksDB keeps that state
    # off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "reefline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir`` when one is configured.  Only
    when none is set (a local session, a test) does the package pick its own
    folder under the SQL warehouse and register it as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/reefline-work"
    sc.setCheckpointDir(f"{root}/checkpoints")
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_workers_import() -> None:
    """Let Python workers import this package when it is not installed there.

    On a cluster the package is installed on the executors or shipped with
    ``--py-files``.  When it is only on the driver's path (a local session
    started from a checkout), add that folder to the ``PYTHONPATH`` that the
    session gives the Python workers it starts for UDF and Arrow stages.
    """
    import os

    from pyspark import SparkContext

    import reefline

    sc = SparkContext._active_spark_context
    if sc is None:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(reefline.__file__)))
    current = sc.environment.get("PYTHONPATH", "")
    parts = [p for p in current.split(os.pathsep) if p]
    if root not in parts:
        sc.environment["PYTHONPATH"] = os.pathsep.join(parts + [root])


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used for small intermediate aggregates that several branches of a plan
    read, so the expensive scan and shuffle under them run once; the files
    are reliable (not executor-local), so a lost executor does not lose them.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
