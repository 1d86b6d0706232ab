"""Keyed tables kept up to date from changelog records.

A keyed table is a folder of versions (``version=0``, ``version=1``, ...),
each a complete Parquet snapshot holding the latest row per key. An upsert
combines the newest snapshot with new records, keeps the latest row per
key by an order (for example record time, partition, offset), removes keys
whose latest record is a deletion and writes the result as the next
version. Readers take the newest version, so a half-written version is
never read as current; running the same upsert again yields the same
rows, because the order decides which record wins.

The merge is one aggregation by key (``max_by``, partial on each map task);
deleted keys are kept in the snapshot as tombstones, so a late, older
record for a deleted key cannot bring it back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.aggregates import latest_by_key

DELETED = "deleted"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, table_dir: str, unfinished: bool = False) -> list[int]:
    """Committed version numbers of a keyed table, ascending; with ``unfinished`` also those of interrupted writes."""
    root, fs = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            success, _ = _fs(spark, f"{status.getPath().toString()}/_SUCCESS")
            if unfinished or fs.exists(success):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def read_snapshot(spark: SparkSession, table_dir: str, with_tombstones: bool = False) -> DataFrame | None:
    """The newest version of a keyed table, or None when it has none yet."""
    vs = versions(spark, table_dir)
    if not vs:
        return None
    snap = spark.read.parquet(f"{table_dir.rstrip('/')}/version={vs[-1]}")
    return snap if with_tombstones else snap.filter(~F.col(DELETED)).drop(DELETED)


def upsert(spark: SparkSession, table_dir: str, records: DataFrame, key_cols: Sequence[str],
           order_cols: Sequence[str], value_cols: Sequence[str]) -> int:
    """Merges ``records`` (with a boolean ``deleted``) into the table; returns the new version.

    ``records`` holds ``key_cols``, ``order_cols``, ``value_cols`` and
    ``deleted``. Order columns are kept in the table so later merges compare
    against them.
    """
    keep = [*dict.fromkeys([*value_cols, *order_cols, DELETED])]
    incoming = records.select(*key_cols, *keep)
    current = read_snapshot(spark, table_dir, with_tombstones=True)
    merged_input = incoming if current is None else current.select(*key_cols, *keep).unionByName(incoming)
    merged = latest_by_key(merged_input, key_cols, order_cols, keep)
    vs = versions(spark, table_dir, unfinished=True)
    new_version = vs[-1] + 1 if vs else 0
    merged.write.mode("errorifexists").parquet(f"{table_dir.rstrip('/')}/version={new_version}")
    return new_version
