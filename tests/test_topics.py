"""Commits, repartitioned topics and console ingest, against their rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keyedflow.operators.ordering import range_numbers
from keyedflow.plans import console, consumers, repartitioning
from keyedflow.sources.topics import STRING_TOPIC_SCHEMA, read_table
from tests.helpers import bag


def test_saved_commits_overrule_stored_ones(spark, sf0001, tmp_path):
    """Also one with a later time, one of a group that read nothing there yet, and several with one time."""
    data, commits = str(tmp_path / "data"), str(tmp_path / "commits")
    for name in ("topic_records", "consumer_commits"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.parquet(f"{data}/{name}.parquet")
    rows = [("agg-app", "agg-in", p, o, 4_000_000_000 + p % 2) for p in range(3) for o in (0, 3, 10**9)]
    spark.createDataFrame(rows, "group_id string, topic string, partition int, committed_offset long, s long") \
        .select("group_id", "topic", "partition", "committed_offset", F.timestamp_seconds("s").alias("commit_ts")) \
        .write.mode("append").parquet(f"{data}/consumer_commits.parquet")
    first = consumers.consume_and_commit(spark, data, commits)
    assert bag(first.collect()) == bag(consumers.consume_uncommitted(spark, data).collect()) != {}
    assert consumers.consume_and_commit(spark, data, commits).count() == 0
    assert consumers.consume_committed_rerun(spark, data).collect() == []


def test_repartitioned_topics(spark, sf001):
    source = spark.read.parquet(os.path.join(sf001, "topic_records.parquet")).distinct()
    out = repartitioning.topic_repartition(spark, sf001)
    rows = out.collect()
    assert bag(out.select(source.columns).collect()) == bag(source.collect())
    places, keys, last = {}, {}, {}
    for r in rows:
        places.setdefault((r.topic, r.new_partition), []).append(r.new_offset)
        if r.key is not None:
            assert keys.setdefault((r.topic, r.key), r.new_partition) == r.new_partition
    assert all(sorted(offsets) == list(range(len(offsets))) for offsets in places.values())
    for r in sorted(rows, key=lambda r: (r.topic, r.new_partition, r.new_offset)):
        place = (r.topic, r.new_partition, r.partition)
        assert last.get(place, -1) < r.offset
        last[place] = r.offset
    assert {p for t, p in places if t == "agg-in"} == {0, 1, 2}


def test_rejected_lines_keep_their_text(spark, tmp_path):
    lines = spark.createDataFrame([("f", 1, "t", "a:b"), ("f", 2, "t", "no colon"), ("f", 3, "t", None)], console.LINES_SCHEMA)
    lines.write.parquet(str(tmp_path / "console_lines.parquet"))
    console.write_ingested(console.parsed_lines(spark, str(tmp_path)), str(tmp_path / "topics"), str(tmp_path / "rejects"))
    assert [(r.key, r.value, r.ts is not None) for r in spark.read.parquet(str(tmp_path / "topics")).collect()] == [("a", "b", True)]
    rejects = {r.line_no: (r.line, r.error) for r in spark.read.parquet(str(tmp_path / "rejects")).collect()}
    assert rejects == {2: ("no colon", "no ':' in the line"), 3: (None, "no text")}


def test_columns_must_match_the_declared_schema(spark, tmp_path):
    spark.sql("select 't' topic, 0 partition, 1 offset, current_timestamp() ts, 'k' key").write.parquet(str(tmp_path / "topic_records.parquet"))
    with pytest.raises(ValueError, match="offset is int, not bigint; value is missing, not string"):
        read_table(spark, str(tmp_path), "topic_records", STRING_TOPIC_SCHEMA)


def test_range_numbers(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("g"), F.hash("id").alias("x"), F.col("id"))
    found = range_numbers(rows, ["g"], ["x", "id"], "n", "size").collect()
    for g in range(3):
        part = sorted((r.x, r.id, r.n, r.size) for r in found if r.g == g)
        assert [(r[2], r[3]) for r in part] == [(i, len(part)) for i in range(len(part))]
