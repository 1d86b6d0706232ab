"""Consumer-group and topic-partition reports over the string topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators import offsets as O
from keyedflow.operators.ordering import BLOCK_COL, cluster_by_block, running_max, with_block
from keyedflow.session import checkpoint_root, path_exists, scratch_dir
from keyedflow.sources.topics import distinct_records, read_table, read_topics

COMMITS_SCHEMA = "group_id string, topic string, partition int, committed_offset bigint, commit_ts timestamp"


def commits_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "consumer_commits", COMMITS_SCHEMA)


def positions(spark: SparkSession, data_dir: str, commits: DataFrame | None = None) -> DataFrame:
    bounds = O.partition_bounds(read_topics(spark, data_dir).select("topic", "partition", "offset"))
    return O.group_positions(bounds, commits if commits is not None else commits_table(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log bounds, effective commit and lag per group and topic partition."""
    return O.consumer_lag(positions(spark, data_dir))


def consume_uncommitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, the records after its latest valid commit (earliest when none)."""
    return O.uncommitted_records(read_topics(spark, data_dir), positions(spark, data_dir)).distinct()


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, offset and time ranges, late records and nulls per topic partition.

    A record is late when its time is below the greatest time of any earlier
    offset of its partition; that running maximum is computed in parallel
    blocks of the log.
    """
    flags = read_topics(spark, data_dir).select(
        "topic", "partition", "offset", "ts",
        F.col("key").isNull().alias("null_key"), F.col("value").isNull().alias("null_value"))
    recs = cluster_by_block(flags, ["topic", "partition"])
    timed = running_max(recs, ["topic", "partition"], "offset", "ts", "_before", include_current=False,
                        totals_from=with_block(flags))
    return timed.drop(BLOCK_COL).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("start_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.count(F.when(F.col("ts") < F.col("_before"), 1)).alias("n_late"),
        F.count(F.when(F.col("null_key"), 1)).alias("n_null_keys"),
        F.count(F.when(F.col("null_value"), 1)).alias("n_null_values"),
    )


# Equivalent SQL (DuckDB dialect) for the consumer-group reports.
_POSITIONS_SQL = """
WITH b AS (SELECT topic, "partition", min("offset") AS start_offset, max("offset") + 1 AS end_offset
           FROM topic_records GROUP BY 1, 2),
g AS (SELECT DISTINCT group_id, topic FROM consumer_commits),
c AS (SELECT group_id, topic, "partition", arg_max(committed_offset, (commit_ts, committed_offset)) AS latest
      FROM consumer_commits GROUP BY 1, 2, 3),
p AS (SELECT g.group_id, b.topic, b."partition", b.start_offset, b.end_offset,
             CASE WHEN c.latest BETWEEN b.start_offset AND b.end_offset THEN c.latest END AS committed_offset
      FROM g JOIN b ON g.topic = b.topic
      LEFT JOIN c ON c.group_id = g.group_id AND c.topic = b.topic AND c."partition" = b."partition")
"""

CONSUMER_LAG_SQL = _POSITIONS_SQL + """
SELECT group_id, topic, "partition", start_offset, end_offset, committed_offset,
       end_offset - coalesce(committed_offset, start_offset) AS lag
FROM p
"""

CONSUME_UNCOMMITTED_SQL = _POSITIONS_SQL + """
SELECT p.group_id, r.topic, r."partition", r."offset", r.ts, r.key, r.value
FROM (SELECT DISTINCT topic, "partition", "offset", ts, key, value FROM topic_records) r
JOIN p ON p.topic = r.topic AND p."partition" = r."partition"
      AND r."offset" >= coalesce(p.committed_offset, p.start_offset)
"""

TOPIC_PARTITION_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", ts, key, value FROM topic_records),
t AS (SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_ts FROM r)
SELECT topic, "partition", count(*)::BIGINT AS n_records, min("offset") AS start_offset,
       max("offset") + 1 AS end_offset, min(ts) AS min_ts, max(ts) AS max_ts,
       count(*) FILTER (WHERE ts < before_ts)::BIGINT AS n_late,
       count(*) FILTER (WHERE key IS NULL)::BIGINT AS n_null_keys,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_null_values
FROM t GROUP BY 1, 2
"""


SAVED_COMMITS_SCHEMA = f"{COMMITS_SCHEMA}, sequence bigint"


def consume_and_commit(spark: SparkSession, data_dir: str, commits_dir: str) -> DataFrame:
    """Reads each group's uncommitted records and saves its new committed offsets.

    Commits saved in ``commits_dir`` are numbered by run and replace those of the stored
    commit table, whatever their times, so a second run without new records returns nothing. The
    consumed records are checkpointed (into ``spark.checkpoint.dir``) before
    the commits are derived from them, so both see the same rows.
    """
    checkpoint_root(spark)
    commits, run = commits_table(spark, data_dir).withColumn("sequence", F.lit(0).cast("bigint")), 1
    if path_exists(spark, commits_dir):
        saved = spark.read.schema(SAVED_COMMITS_SCHEMA).parquet(commits_dir)
        commits = commits.unionByName(saved)
        run = (saved.agg(F.max("sequence")).first()[0] or 0) + 1
    consumed = O.uncommitted_records(read_topics(spark, data_dir), positions(spark, data_dir, commits)).distinct().checkpoint()
    O.next_commits(consumed).select(
        "group_id", "topic", "partition", "committed_offset", F.current_timestamp().alias("commit_ts"),
        F.lit(run).cast("bigint").alias("sequence")).write.mode("append").parquet(commits_dir)
    return consumed


def consume_committed_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each group reads when it consumes again right after it saved its commits: nothing."""
    commits_dir = scratch_dir(spark, "commits")
    consume_and_commit(spark, data_dir, commits_dir)
    return consume_and_commit(spark, data_dir, commits_dir).select("group_id", "topic", "partition", "offset", "ts", "key", "value")


def key_partition_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and key: how many partitions hold the key's records, and how many records.

    Keys normally stay in one partition; a key spread over several is one
    whose log order depends on the partition order chosen by per-key jobs.
    Null keys are reported as one group. Both counts pre-aggregate per
    (topic, key, partition) before the shuffle by key, so a hot key costs
    one row per map task and partition.
    """
    recs = distinct_records(read_topics(spark, data_dir).select("topic", "partition", "offset", "key"))
    per_partition = recs.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("_n"))
    return per_partition.groupBy("topic", "key").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_partitions"),
        F.sum("_n").cast("bigint").alias("n_records"))


# Equivalent SQL (DuckDB dialect) for the key spread report.
KEY_PARTITION_SPREAD_SQL = """
SELECT topic, key, count(DISTINCT "partition")::BIGINT AS n_partitions, count(*)::BIGINT AS n_records
FROM (SELECT DISTINCT topic, "partition", "offset", key FROM topic_records) r
GROUP BY topic, key
"""
