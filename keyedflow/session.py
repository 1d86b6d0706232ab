"""Session defaults and scratch locations for jobs."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "keyedflow", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume.

    UTC session time, adaptive execution with skew-join splitting, no web
    UI, Arrow for Python steps and RocksDB for streaming state. Size
    ``spark.sql.shuffle.partitions`` to the data (about 128 MB per
    partition after the largest shuffle); AQE coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state off the JVM heap, with cheap incremental commits.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh local
    folder is created and recorded in the setting; on a cluster the setting
    must name shared storage, so its absence is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for job state and progress")
        root = tempfile.mkdtemp(prefix="keyedflow-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Tables made in this block have their shuffle files removed as soon as an action on them ends.

    Otherwise the files stay until the driver happens to collect its garbage,
    so that a job of several large steps holds those of all steps. Meant for
    tables with one action, such as a checkpoint: another would shuffle again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists on the path's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


_SHIPPED_MARK = "_keyedflow_shipped"


def ship_to_executors(spark: SparkSession | None = None) -> None:
    """Makes this package importable by Python workers on every executor.

    Jobs whose steps run Python on executors (pandas UDFs, state functions,
    folds) refer to functions of this package. Deployments usually pass the
    package with ``--py-files``; this does the same from inside a session,
    once per Spark context: the package is zipped in memory, written to a
    fresh file (under the shared checkpoint folder when not in local mode)
    and added with ``addPyFile``.
    """
    spark = spark or SparkSession.getActiveSession() or SparkSession._instantiatedSession
    if spark is None:
        return
    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_MARK, False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(pkg_dir)))
    if sc.master.startswith("local"):
        archive = os.path.join(tempfile.mkdtemp(prefix="keyedflow-pkg-"), "keyedflow.zip")
        with open(archive, "wb") as f:
            f.write(buf.getvalue())
    else:
        archive = f"{checkpoint_root(spark)}/pyfiles-{uuid.uuid4().hex[:12]}/keyedflow.zip"
        jvm = sc._jvm
        path = jvm.org.apache.hadoop.fs.Path(archive)
        out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
        try:
            out.write(bytearray(buf.getvalue()))
        finally:
            out.close()
    sc.addPyFile(archive)
    setattr(sc, _SHIPPED_MARK, True)
