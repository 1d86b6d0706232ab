"""Streaming jobs: results over several micro-batches and a restart equal the batch jobs."""

from __future__ import annotations

import os
import shutil
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyedflow.plans import stateless
from tests.helpers import bag


def stage_in_chunks(spark, sf001, root, topic, n_chunks, order):
    """Writes a topic's rows as ``n_chunks`` files, each chunk a run of ``order``."""
    recs = spark.read.parquet(os.path.join(sf001, "topic_records.parquet")).filter(F.col("topic") == topic)
    ranked = recs.withColumn("_chunk", F.floor(
        (F.row_number().over(Window.orderBy(*order)) - 1) * n_chunks / F.count(F.lit(1)).over(Window.partitionBy())))
    chunks = []
    for i in range(n_chunks):
        path = os.path.join(root, f"chunk-{i}")
        ranked.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(path)
        chunks.append(path)
    return chunks


def feed(chunks, source, upto):
    """Makes the first ``upto`` chunk files visible in the stream's source folder."""
    os.makedirs(source, exist_ok=True)
    for i, c in enumerate(chunks[:upto]):
        for f in os.listdir(c):
            if f.endswith(".parquet"):
                dst = os.path.join(source, f"{i:03d}-{f}")
                if not os.path.exists(dst):
                    shutil.copyfile(os.path.join(c, f), dst)


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path / uuid.uuid4().hex[:8])


def test_consume_and_commit_second_run_is_empty(spark, sf001, work):
    from keyedflow.plans import consumers
    first = consumers.consume_and_commit(spark, sf001, f"{work}/commits")
    assert bag(first.collect()) == bag(consumers.consume_uncommitted(spark, sf001).collect())
    assert consumers.consume_and_commit(spark, sf001, f"{work}/commits").count() == 0


def test_reduce_by_key_is_seeded_by_first_value(spark):
    from keyedflow.operators.aggregates import reduce_by_key
    rows = [("k", 0, 2, "b"), ("k", 0, 1, "a"), ("j", 1, 5, "x"), ("k", 1, 0, "c")]
    df = spark.createDataFrame(rows, "key string, partition int, offset bigint, value string")
    got = {r.key: r.value for r in reduce_by_key(df, lambda acc, v: acc + "+" + v).collect()}
    assert got == {"k": "a+b+c", "j": "x"}


def test_associative_reducer_combines_stretches_of_like_length(spark):
    from keyedflow.operators.aggregates import reduce_by_key
    df = spark.range(3000).selectExpr("1 as key", "cast(id % 3 as int) as partition", "id as offset", "cast(id as string) as value")
    in_order = [str(i) for p in range(3) for i in range(p, 3000, 3)]
    assert reduce_by_key(df, "{} {}".format, associative=True).first().value == " ".join(in_order)
    depth = reduce_by_key(df.withColumn("value", F.lit("0")), lambda a, b: str(max(int(a), int(b)) + 1), associative=True)
    assert int(depth.first().value) < 30


def test_batch_peek_observation_matches_output(spark, sf001):
    from keyedflow.operators.transforms import peek_observed
    routed, observation = peek_observed(stateless.stateless_routing(spark, sf001), "routed")
    rows = routed.collect()
    assert observation.get["records"] == len(rows)


def test_live_windows_follow_one_watermark(spark, sf001):
    from keyedflow.streaming.replay import window_stream_watermark
    records = {(r.partition, r.offset): r for r in spark.read.parquet(os.path.join(sf001, "topic_records.parquet"))
               .where("topic = 'window-in' and key is not null and value is not null").collect()}
    arrivals = [r for r in spark.read.parquet(os.path.join(sf001, "arrivals.parquet")).where("topic = 'window-in'").collect()]
    batches = {}
    for (partition, offset), r in records.items():
        came = min((a.batch for a in arrivals if a.partition == partition and a.end_offset > offset), default=1000)
        batches.setdefault(came, []).append(r)
    watermark, kept, late = 0, {}, 0
    for _, batch in sorted(batches.items()):
        for r in batch:
            start = int(r.ts.timestamp()) // 10 * 10
            if start + 10 > watermark:
                kept.setdefault((r.key, start), []).append((r.partition, r.offset, r.value))
            else:
                late += 1
        watermark = max(watermark, *(r.ts.timestamp() for r in batch))
    found = {(r.key, int(r.window_start.timestamp())): r.value for r in window_stream_watermark(spark, sf001).collect()}
    assert late > 0 and found == {w: " ".join(v for _, _, v in sorted(parts)) for w, parts in kept.items()}
