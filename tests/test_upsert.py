"""Keyed-table upserts: incremental merges, deletions, tombstones and reruns."""

from __future__ import annotations

import datetime as dt

from keyedflow.operators.upsert import read_snapshot, upsert, versions

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
DDL = "key string, value bigint, deleted boolean, ts timestamp, partition int, offset bigint"


def rows(spark, items):
    data = [(k, v, v is None, BASE + dt.timedelta(seconds=s), p, o) for k, v, s, p, o in items]
    return spark.createDataFrame(data, DDL)


def current(spark, table):
    return {r.key: r.value for r in read_snapshot(spark, table).collect()}


def test_incremental_merges_follow_the_latest_record(spark, tmp_path):
    table = str(tmp_path / "t")
    order, values = ["ts", "partition", "offset"], ["value"]
    upsert(spark, table, rows(spark, [("a", 1, 1, 0, 1), ("b", 5, 1, 0, 2), ("a", 2, 2, 0, 3)]), ["key"], order, values)
    assert current(spark, table) == {"a": 2, "b": 5}
    # delete b, replace a, insert c
    upsert(spark, table, rows(spark, [("b", None, 3, 0, 4), ("a", 7, 3, 0, 5), ("c", 9, 3, 1, 1)]), ["key"], order, values)
    assert current(spark, table) == {"a": 7, "c": 9}
    # an older record for the deleted key does not bring it back; a tie in ts is broken by partition
    upsert(spark, table, rows(spark, [("b", 4, 2, 0, 9), ("c", 3, 3, 0, 9)]), ["key"], order, values)
    assert current(spark, table) == {"a": 7, "c": 9}
    before = current(spark, table)
    upsert(spark, table, rows(spark, [("b", 4, 2, 0, 9), ("c", 3, 3, 0, 9)]), ["key"], order, values)
    assert current(spark, table) == before
    assert versions(spark, table) == [0, 1, 2, 3]


def test_an_interrupted_write_does_not_block_the_next(spark, tmp_path):
    table = tmp_path / "t"
    args = ["key"], ["ts", "partition", "offset"], ["value"]
    upsert(spark, str(table), rows(spark, [("a", 1, 1, 0, 1)]), *args)
    (table / "version=1" / "_temporary").mkdir(parents=True)
    upsert(spark, str(table), rows(spark, [("a", 2, 2, 0, 2)]), *args)
    assert current(spark, str(table)) == {"a": 2}
