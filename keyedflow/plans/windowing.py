"""Windowed jobs over the ``window-in`` topic.

All windowed jobs share one rule for late records: per topic partition in
offset order, the stream time is the greatest record time so far, and a
record is dropped from a window whose end is at or before it. Records with
a null key or value are skipped and do not advance time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.binary import utf8_bytes, windowed_key_bytes
from keyedflow.operators import windows as W
from keyedflow.operators.offsets import placed_behind
from keyedflow.session import path_exists, scratch_dir
from keyedflow.sources.topics import RAW_TOPIC_SCHEMA, distinct_records, non_null_records, read_topics

WINDOW_TOPIC = "window-in"
OUTPUT_TOPIC = "window-out"
OUTPUT_PARTITIONS = 3
WINDOW_MS = 10_000
HOP_MS = 5_000
GAPPED_EVERY_MS = 12_000
SLIDING_MS = 5 * 60_000
SESSION_GAP_MS = 30 * 60_000


def window_input(spark: SparkSession, data_dir: str, topic: str = WINDOW_TOPIC) -> DataFrame:
    return non_null_records(read_topics(spark, data_dir, [topic]))


def windowed(spark: SparkSession, data_dir: str, size_ms: int = WINDOW_MS, advance_ms: int | None = None) -> DataFrame:
    return W.windowed_records(window_input(spark, data_dir), size_ms, advance_ms)


def windowed_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values per key in 10-second tumbling windows, late records dropped."""
    return W.window_concat(windowed(spark, data_dir).filter(~F.col("late")))


def tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count and UTF-16 length per key in 10-second windows."""
    return W.window_count(windowed(spark, data_dir).filter(~F.col("late")))


def window_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One update per kept record with its window's concatenation so far."""
    return W.window_changelog(windowed(spark, data_dir).filter(~F.col("late")))


def late_records_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records dropped as late, with the stream time that closed their window."""
    late = windowed(spark, data_dir).filter(F.col("late"))
    return late.select("partition", "offset", "key", "ts",
                       F.timestamp_millis("window_start_ms").alias("window_start"),
                       F.timestamp_millis("stream_ms").alias("stream_time"))


def hopping_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values per key in 10-second windows opened every 5 seconds."""
    return W.window_concat(windowed(spark, data_dir, WINDOW_MS, HOP_MS).filter(~F.col("late")))


def gapped_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values per key in 10-second windows opened every 12 seconds."""
    return W.window_concat(windowed(spark, data_dir, WINDOW_MS, GAPPED_EVERY_MS).filter(~F.col("late")))


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts in five-minute windows anchored on each record."""
    recs = distinct_records(window_input(spark, data_dir).select("partition", "offset", "key", "ts"),
                            ["partition", "offset"])
    return W.sliding_windows(recs, SLIDING_MS)


def session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per key split by more than 30 minutes of inactivity."""
    recs = distinct_records(window_input(spark, data_dir).select("partition", "offset", "key", "ts", "value"),
                            ["partition", "offset"])
    return W.session_windows(recs, SESSION_GAP_MS)


def encode_windowed(concat: DataFrame) -> DataFrame:
    """Windowed results as topic bytes: key text then the 8-byte window start."""
    return concat.select(
        "window_start",
        windowed_key_bytes("key", F.unix_millis("window_start")).alias("key"),
        utf8_bytes("value").alias("value"))


def encode_windowed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10-second windowed concatenation encoded as windowed topic bytes."""
    return encode_windowed(windowed_concat(spark, data_dir))


def publish_corrections(spark: SparkSession, data_dir: str, corrections: DataFrame, topic_dir: str) -> None:
    """Appends corrected values to the windowed output topic, behind its stored records and those already in ``topic_dir``.

    A correction that ``topic_dir`` holds already isn't appended again.
    """
    rows = encode_windowed(corrections).drop("window_start")
    existing = read_topics(spark, data_dir, [OUTPUT_TOPIC], table="raw_topic_bytes", schema=RAW_TOPIC_SCHEMA)
    if path_exists(spark, topic_dir):
        published = spark.read.parquet(topic_dir)
        rows = rows.join(published, ["key", "value"], "left_anti")
        existing = existing.unionByName(published)
    placed_behind(rows, existing, ["key"], OUTPUT_PARTITIONS).select(
        F.lit(OUTPUT_TOPIC).alias("topic"), "partition", "offset", "ts", "key", "value").write.mode("append").parquet(topic_dir)


def window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows that lost late records, with their live and their full value; the full ones are published."""
    out = scratch_dir(spark, "corrections")
    W.window_corrections(windowed(spark, data_dir)).write.parquet(f"{out}/windows")
    corrections = spark.read.parquet(f"{out}/windows")
    publish_corrections(spark, data_dir, corrections, f"{out}/topic")
    return corrections


# Equivalent SQL (DuckDB dialect) for the windowed jobs. The shared prefix
# computes each record's stream time: the greatest ts so far in its partition.
_TIMED_WINDOW_RECORDS_SQL = """
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", ts, key, value FROM topic_records
  WHERE topic = 'window-in' AND key IS NOT NULL AND value IS NOT NULL),
t AS (
  SELECT *, epoch_ms(ts) AS ms,
         max(epoch_ms(ts)) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
  FROM r)
"""

WINDOWED_CONCAT_SQL = _TIMED_WINDOW_RECORDS_SQL + """
SELECT key, to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 10000) AS window_end,
       string_agg(value, ' ' ORDER BY "partition", "offset") AS value
FROM (SELECT *, ms - (ms % 10000) AS ws FROM t) w
WHERE ws + 10000 > stream_ms
GROUP BY key, ws
"""

TUMBLING_COUNT_SQL = _TIMED_WINDOW_RECORDS_SQL + """
SELECT key, to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 10000) AS window_end,
       count(*)::BIGINT AS n_records,
       sum(length(value) + length(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))::BIGINT AS n_chars
FROM (SELECT *, ms - (ms % 10000) AS ws FROM t) w
WHERE ws + 10000 > stream_ms
GROUP BY key, ws
"""

WINDOW_CHANGELOG_SQL = _TIMED_WINDOW_RECORDS_SQL + """
SELECT key, "partition", "offset", to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 10000) AS window_end,
       string_agg(value, ' ') OVER (PARTITION BY key, ws ORDER BY "partition", "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM (SELECT *, ms - (ms % 10000) AS ws FROM t) w
WHERE ws + 10000 > stream_ms
"""

LATE_RECORDS_DROPPED_SQL = _TIMED_WINDOW_RECORDS_SQL + """
SELECT "partition", "offset", key, ts, to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(stream_ms) AS stream_time
FROM (SELECT *, ms - (ms % 10000) AS ws FROM t) w
WHERE ws + 10000 <= stream_ms
"""

WINDOW_CORRECTIONS_SQL = _TIMED_WINDOW_RECORDS_SQL + """
SELECT key, to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 10000) AS window_end,
       count(*) FILTER (WHERE ws + 10000 <= stream_ms) AS n_late,
       string_agg(value, ' ' ORDER BY "partition", "offset") FILTER (WHERE ws + 10000 > stream_ms) AS live_value,
       string_agg(value, ' ' ORDER BY "partition", "offset") AS value
FROM (SELECT *, ms - (ms % 10000) AS ws FROM t) w
GROUP BY key, ws HAVING n_late > 0
"""

HOPPING_CONCAT_SQL = _TIMED_WINDOW_RECORDS_SQL + """
SELECT key, to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 10000) AS window_end,
       string_agg(value, ' ' ORDER BY "partition", "offset") AS value
FROM (SELECT *, ms - (ms % 5000) - k * 5000 AS ws FROM t, (SELECT unnest([0, 1]) AS k) ks) w
WHERE ws + 10000 > ms AND ws + 10000 > stream_ms
GROUP BY key, ws
"""

GAPPED_WINDOWS_SQL = _TIMED_WINDOW_RECORDS_SQL + """
SELECT key, to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 10000) AS window_end,
       string_agg(value, ' ' ORDER BY "partition", "offset") AS value
FROM (SELECT *, ms - (ms % 12000) AS ws FROM t) w
WHERE ms - ws < 10000 AND ws + 10000 > stream_ms
GROUP BY key, ws
"""

SLIDING_WINDOWS_SQL = """
WITH r AS (
  SELECT DISTINCT "partition", "offset", key, epoch_ms(ts) AS ms FROM topic_records
  WHERE topic = 'window-in' AND key IS NOT NULL AND value IS NOT NULL),
c AS (
  SELECT key, ms,
         count(*) OVER (PARTITION BY key ORDER BY ms RANGE BETWEEN 300000 PRECEDING AND CURRENT ROW) AS before_n,
         count(*) OVER (PARTITION BY key ORDER BY ms RANGE BETWEEN 1 FOLLOWING AND 300001 FOLLOWING) AS after_n
  FROM r),
w AS (
  SELECT key, ms - 300000 AS s, ms AS e, before_n AS n FROM c
  UNION
  SELECT key, ms + 1 AS s, ms + 300001 AS e, after_n AS n FROM c WHERE after_n > 0)
SELECT DISTINCT key, to_timestamp(0) + to_milliseconds(s) AS window_start,
       to_timestamp(0) + to_milliseconds(e) AS window_end, n::BIGINT AS n_records
FROM w
"""

SESSION_WINDOWS_SQL = """
WITH r AS (
  SELECT DISTINCT "partition", "offset", key, ts, value FROM topic_records
  WHERE topic = 'window-in' AND key IS NOT NULL AND value IS NOT NULL),
g AS (
  SELECT *, CASE WHEN epoch_ms(ts) - lag(epoch_ms(ts))
                      OVER (PARTITION BY key ORDER BY ts, "partition", "offset") <= 1800000
                 THEN 0 ELSE 1 END AS new_session
  FROM r),
s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY key ORDER BY ts, "partition", "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g)
SELECT key, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS n_records,
       sum(length(value) + length(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))::BIGINT AS n_chars
FROM s GROUP BY key, sid
"""
