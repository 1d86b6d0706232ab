"""Activity reports over all topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.sources.topics import non_null_records, read_topics


def active_keys(records: DataFrame, every: str = "hour") -> DataFrame:
    """Exact number of distinct keys per topic and calendar ``every`` (hour or minute), and its mean over the topic's time span.

    Returns ``topic, start, n_keys, avg_keys``. Stretches without records have no row but count as 0 in the mean. The distinct
    collapses a busy key on each map task, and the mean is taken over one row per topic and stretch.
    """
    seconds = {"hour": 3600, "minute": 60}[every]
    active = records.select("topic", F.date_trunc(every, "ts").alias("start"), "key").distinct()
    counts = active.groupBy("topic", "start").agg(F.count(F.lit(1)).alias("n_keys"))
    topic = Window.partitionBy("topic")
    start = F.unix_seconds("start")
    stretches = (F.max(start).over(topic) - F.min(start).over(topic)) / seconds + 1
    return counts.withColumn("avg_keys", F.sum("n_keys").over(topic) / stretches)


def hourly_active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active keys of every topic per hour and on average. Records without a key or value don't count."""
    return active_keys(non_null_records(read_topics(spark, data_dir))).withColumnRenamed("start", "hour_start")


# Equivalent SQL (DuckDB dialect).
HOURLY_ACTIVE_KEYS_SQL = """
WITH h AS (SELECT topic, date_trunc('hour', ts) AS hour_start, count(DISTINCT key) AS n_keys FROM topic_records
           WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
t AS (SELECT topic, sum(n_keys) / (date_diff('hour', min(hour_start), max(hour_start)) + 1) AS avg_keys FROM h GROUP BY topic)
SELECT topic, hour_start, n_keys, avg_keys FROM h JOIN t USING (topic)
"""
