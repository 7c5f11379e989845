"""Session settings the jobs rely on.

All times in the platform are epoch milliseconds in UTC, so every job pins the
session time zone to UTC before it formats or buckets timestamps. Jobs that
need durable scratch space (stream checkpoints, upsert logs, lineage cuts) take
it from ``spark.checkpoint.dir``; only a local-mode session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams started from now on keep their state in RocksDB, with a bounded share of memory.

    A stream that remembers every trade has more state than fits in memory. One that was
    started before goes on as its checkpoint says.
    """
    store = "spark.sql.streaming.stateStore"
    spark.conf.set(f"{store}.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set(f"{store}.rocksdb.boundedMemoryUsage", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it has to be a shared file system). In a
    local-mode session without it, a fresh temporary folder is created and
    registered, which is what tests do.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that keep state need a shared folder"
        )
    root = tempfile.mkdtemp(prefix="tickflow-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tickflow/{job}/{uuid.uuid4().hex}"


_SHIPPED_KEY = "tickflow.pyfiles"


def ship_package(spark: SparkSession) -> None:
    """Make ``tickflow`` importable in Python workers (once per session).

    Jobs whose tasks run Python (pandas UDFs, stateful stream processors) need
    the package on every executor. When it is installed there this is a
    no-op cost; otherwise the package is zipped and added with ``addPyFile``,
    as ``--py-files`` would do.
    """
    if spark.conf.get(_SHIPPED_KEY, None):
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tickflow-pyfiles-")
    archive = os.path.join(out_dir, "tickflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, archive)


def materialize(df):
    """Write a frame to the checkpoint folder and return a frame reading it.

    Used for tables that several branches of a job read (the indicator table,
    per-value counts), so their lineage is computed once, and survives lost
    executors, instead of once per branch.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
