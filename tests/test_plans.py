"""Plan checks: column-only jobs stay in the JVM, filters reach the scan, shuffles stay few."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyedflow.plans import aggregations, codecs, consumers, joining, stateless, windowing


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


COLUMN_ONLY = [aggregations.key_aggregates, aggregations.aggregate_changelog, aggregations.materialize_latest,
               stateless.stateless_routing, stateless.filter_value_prefix, stateless.flat_map_cases,
               windowing.windowed_concat, windowing.sliding_windows, windowing.session_windows,
               joining.stream_joins, codecs.decode_binary_topic, consumers.consumer_lag,
               consumers.topic_partition_summary]


@pytest.mark.parametrize("query", COLUMN_ONLY, ids=[q.__name__ for q in COLUMN_ONLY])
def test_column_only_jobs_run_no_python(spark, sf001, query):
    plan = executed_plan(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_topic_filter_and_prefix_reach_the_scan(spark, sf001):
    plan = stateless.filter_value_prefix(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(value,a)" in plan
    plan = aggregations.key_aggregates(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(topic,agg-in)" in plan
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,ts:timestamp,key:string,value:string>" \
        in plan or "ReadSchema: struct<topic:string,partition:int,offset:bigint,key:string,value:string" in plan


def test_key_aggregates_shuffles(spark, sf001):
    # copies collapse map-side in the first exchange, the second gathers key
    # segments, the third gathers keys; all three aggregate partially first
    plan = executed_plan(aggregations.key_aggregates(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("partial_") >= 2


def test_partition_summary_reads_no_text(spark, sf001):
    plan = consumers.topic_partition_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,ts:timestamp,key:string,value:string>" in plan
    assert "IsNull" in plan or "isnull" in plan


def test_stream_joins_join_once(spark, sf001):
    plan = executed_plan(joining.stream_joins(spark, sf001)).split("== Final Plan ==")[-1]
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 2 and sum("LeftAnti" in line for line in joins) == 1


def test_a_hot_join_bucket_is_cut_into_pieces(spark):
    from keyedflow.operators.joins import all_join_types
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
                "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        records = spark.range(0, 24_000, 1, 12).select(
            F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_millis(F.lit(1_000_000)).alias("ts"),
            F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("k"), "id")).alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("value"))
        joined = all_join_types(records, records.where("offset < 8"), 1000)
        counts = Counter(r.join_type for r in joined.collect())
        assert counts["inner"] == 12_000 * 4 + 4 and counts["left"] == counts["outer"] == counts["inner"] + 12_000 - 4
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
