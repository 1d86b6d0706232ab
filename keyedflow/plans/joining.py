"""Joins of the ``join-left`` and ``join-right`` topics: within five minutes, and of a stream with a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyedflow.functions.text import format_joined
from keyedflow.operators.joins import all_join_types, table_join, windowed_join
from keyedflow.session import scratch_dir
from keyedflow.sources.topics import non_null_records, read_topics

LEFT_TOPIC = "join-left"
RIGHT_TOPIC = "join-right"
JOIN_BOUND_MS = 5 * 60_000


def join_side(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    # Redelivered copies are removed inside the join, on its own exchange.
    return non_null_records(read_topics(spark, data_dir, [topic])).select("partition", "offset", "ts", "key", "value")


def stream_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner, left and outer results of the five-minute join, tagged by type."""
    left = join_side(spark, data_dir, LEFT_TOPIC)
    right = join_side(spark, data_dir, RIGHT_TOPIC)
    return all_join_types(left, right, JOIN_BOUND_MS).select(
        "join_type", "key", "value", "ts", "left_partition", "left_offset", "right_partition", "right_offset")


def outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the outer result of the five-minute join."""
    left = join_side(spark, data_dir, LEFT_TOPIC)
    right = join_side(spark, data_dir, RIGHT_TOPIC)
    return windowed_join(left, right, JOIN_BOUND_MS, "outer").select(
        "key", "value", "ts", "left_partition", "left_offset", "right_partition", "right_offset")


def write_join_topics(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Writes the inner, left and outer results to three topic folders."""
    joined = stream_joins(spark, data_dir)
    # One folder per result: join_type=inner, join_type=left and join_type=outer.
    joined.write.mode("append").partitionBy("join_type").parquet(out_dir)


def enriched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left records as records of an output topic, with the value that the right topic held for their key."""
    right = non_null_records(read_topics(spark, data_dir, [RIGHT_TOPIC]), "key")
    return table_join(join_side(spark, data_dir, LEFT_TOPIC), right).select(
        "partition", "offset", "ts", "key", format_joined("value", "right_value").alias("value"),
        "right_ts", "right_partition", "right_offset")


def stream_table_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left topic enriched from the right one as a table, read back from the output topic it was written to."""
    out = scratch_dir(spark, "enriched")
    enriched_records(spark, data_dir).write.parquet(out)
    return spark.read.parquet(out)


# Equivalent SQL (DuckDB dialect) for the join with a table.
STREAM_TABLE_JOIN_SQL = """
WITH l AS (SELECT DISTINCT "partition", "offset", ts, key, value FROM topic_records
           WHERE topic = 'join-left' AND key IS NOT NULL AND value IS NOT NULL),
r AS (SELECT DISTINCT "partition", "offset", ts, key, value FROM topic_records
      WHERE topic = 'join-right' AND key IS NOT NULL),
m AS (SELECT l.*, r.ts AS rt, r."partition" AS rp, r."offset" AS ro, r.value AS rv,
             row_number() OVER (PARTITION BY l."partition", l."offset" ORDER BY r.ts DESC NULLS LAST, rp DESC, ro DESC) AS n
      FROM l LEFT JOIN r ON r.key = l.key AND r.ts <= l.ts)
SELECT "partition", "offset", ts, key, 'left=' || value || ', right=' || coalesce(rv, 'null') AS value,
       CASE WHEN rv IS NOT NULL THEN rt END AS right_ts, CASE WHEN rv IS NOT NULL THEN rp END AS right_partition,
       CASE WHEN rv IS NOT NULL THEN ro END AS right_offset
FROM m WHERE n = 1
"""

# Equivalent SQL (DuckDB dialect) for the five-minute joins: every pair within
# the bound, then the unmatched records of each side.
STREAM_JOINS_SQL = """
WITH l AS (SELECT DISTINCT "partition", "offset", ts, key, value FROM topic_records
           WHERE topic = 'join-left' AND key IS NOT NULL AND value IS NOT NULL),
r AS (SELECT DISTINCT "partition", "offset", ts, key, value FROM topic_records
      WHERE topic = 'join-right' AND key IS NOT NULL AND value IS NOT NULL),
p AS (SELECT l.key, 'left=' || l.value || ', right=' || r.value AS value, greatest(l.ts, r.ts) AS ts,
             l."partition" AS left_partition, l."offset" AS left_offset,
             r."partition" AS right_partition, r."offset" AS right_offset
      FROM l JOIN r ON l.key = r.key AND abs(epoch_ms(l.ts) - epoch_ms(r.ts)) <= 300000),
lo AS (SELECT l.key, 'left=' || l.value || ', right=null' AS value, l.ts,
              l."partition" AS left_partition, l."offset" AS left_offset,
              CAST(NULL AS INTEGER) AS right_partition, CAST(NULL AS BIGINT) AS right_offset
       FROM l WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.key = l.key
                                AND abs(epoch_ms(l.ts) - epoch_ms(r.ts)) <= 300000)),
ro AS (SELECT r.key, 'left=null, right=' || r.value AS value, r.ts,
              CAST(NULL AS INTEGER) AS left_partition, CAST(NULL AS BIGINT) AS left_offset,
              r."partition" AS right_partition, r."offset" AS right_offset
       FROM r WHERE NOT EXISTS (SELECT 1 FROM l WHERE r.key = l.key AND abs(epoch_ms(l.ts) - epoch_ms(r.ts)) <= 300000))
SELECT 'inner' AS join_type, * FROM p
UNION ALL SELECT 'left', * FROM p UNION ALL SELECT 'left', * FROM lo
UNION ALL SELECT 'outer', * FROM p UNION ALL SELECT 'outer', * FROM lo UNION ALL SELECT 'outer', * FROM ro
"""
