"""Compacts changelog topics: of every key, each partition keeps the newest record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.aggregates import latest_by_key
from keyedflow.session import scratch_dir
from keyedflow.sources.topics import RAW_TOPIC_SCHEMA, read_topics


def compact_records(records: DataFrame) -> DataFrame:
    """Per topic, partition and key the record with the greatest offset, unchanged; time plays no part.

    Keys are compared as they are stored, so a windowed topic keeps one record per key and window. Records with a null key go. A
    deletion stays if it is its key's newest record, so that readers who are behind see it. Each map task sends on
    only the newest record of a key.
    """
    newest = latest_by_key(records.where("key is not null"), ["topic", "partition", "key"], ["offset"], ["offset", "ts", "value"])
    return newest.select("topic", "partition", "offset", "ts", "key", "value")


def topic_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The binary changelog topics compacted, read back from the topic folders they were written to."""
    out = scratch_dir(spark, "compacted")
    compact_records(read_topics(spark, data_dir, table="raw_topic_bytes", schema=RAW_TOPIC_SCHEMA)).write.partitionBy("topic").parquet(out)
    return spark.read.parquet(out).select(F.col("topic").cast("string").alias("topic"), "partition", "offset", "ts", "key", "value")


# Equivalent SQL (DuckDB dialect).
TOPIC_COMPACT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", ts, key, value FROM raw_topic_bytes WHERE key IS NOT NULL)
SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) = 1
"""
