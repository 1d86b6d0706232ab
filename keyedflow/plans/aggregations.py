"""Per-key aggregation jobs over the ``agg-in`` topic and count changelogs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.binary import be_long, utf8_text
from keyedflow.functions.text import derived_key
from keyedflow.operators import aggregates as A
from keyedflow.sources.topics import (
    INT_KEY_TOPIC_SCHEMA, RAW_TOPIC_SCHEMA, distinct_records, non_null_records, read_topics)

AGG_TOPIC = "agg-in"
COUNT_TOPIC = "count-out"


def aggregation_input(spark: SparkSession, data_dir: str, topic: str = AGG_TOPIC) -> DataFrame:
    """Records of the aggregation topic with null keys and values skipped.

    Redelivered copies are left in; the aggregates remove them on the same
    exchange that gathers each key segment.
    """
    return non_null_records(read_topics(spark, data_dir, [topic])).select("key", "partition", "offset", "ts", "value")


def key_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: record count, UTF-16 character total and log-order concatenation."""
    return A.key_aggregates(aggregation_input(spark, data_dir)).select("key", "n_records", "n_chars", "reduced")


def aggregate_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update of the per-key aggregates: one row per record."""
    return A.key_changelog(aggregation_input(spark, data_dir)).select(
        "key", "partition", "offset", "ts", "n_records", "n_chars", "reduced")


def count_by_derived_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts records per key trimmed and lower-cased, with the source keys merged."""
    recs = distinct_records(non_null_records(read_topics(spark, data_dir, [AGG_TOPIC]))
                            .select("partition", "offset", "key"), ["partition", "offset"])
    return A.count_by_derived_key(recs, derived_key)


def _changes_fold():
    """Counts how often a key's value differs from its previous value.

    Order-dependent: the step only makes sense in log order. Two stretches
    of a key's log merge by adding their changes, plus one when the first
    stretch's last value differs from the second's first.
    """
    def initial():
        return [None, None, 0, 0]  # first value, last value, records, changes

    def step(acc, v):
        first, last, n, changes = acc
        if n > 0 and v != last:
            changes += 1
        return [v if n == 0 else first, v, n + 1, changes]

    def merge(a, b):
        if a[2] == 0:
            return b
        if b[2] == 0:
            return a
        return [a[0], b[1], a[2] + b[2], a[3] + b[3] + (1 if a[1] != b[0] else 0)]

    def finish(acc):
        return acc[3]

    return initial, step, merge, finish


def ordered_fold_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key of ``agg-in``: number of value changes, folded in log order."""
    recs = distinct_records(aggregation_input(spark, data_dir).drop("ts"), ["partition", "offset"])
    initial, step, merge, finish = _changes_fold()
    out = A.fold_by_key(recs, initial, step, "bigint", finish=finish, merge=merge)
    return out.withColumnRenamed("value", "n_changes")


def count_changelog(spark: SparkSession, data_dir: str, topic: str = COUNT_TOPIC) -> DataFrame:
    """Decoded records of a count changelog topic (UTF-8 key, 8-byte long value).

    Records with a null key or a value of the wrong length are left out; a
    null value is a deletion.
    """
    raw = read_topics(spark, data_dir, [topic], table="raw_topic_bytes", schema=RAW_TOPIC_SCHEMA)
    raw = raw.filter(F.col("key").isNotNull() & (F.col("value").isNull() | (F.octet_length("value") == 8)))
    return raw.select(utf8_text("key").alias("key"), be_long("value").alias("value"),
                      F.col("value").isNull().alias("deleted"), "ts", "partition", "offset")


def materialize_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current count per key from the count changelog, deletions applied."""
    latest = A.latest_by_key(count_changelog(spark, data_dir), ["key"], ["ts", "partition", "offset"],
                             ["value", "deleted", "ts", "partition", "offset"])
    return latest.filter(~F.col("deleted")).select("key", "value", "ts", "partition", "offset")


# Equivalent SQL (DuckDB dialect) for the per-key aggregates, used by tests to
# check the Spark plan on real tables.
KEY_AGGREGATES_SQL = """
WITH r AS (
  SELECT DISTINCT "partition", "offset", ts, key, value FROM topic_records
  WHERE topic = 'agg-in' AND key IS NOT NULL AND value IS NOT NULL)
SELECT key, count(*)::BIGINT AS n_records,
       sum(length(value) + length(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))::BIGINT AS n_chars,
       string_agg(value, ' ' ORDER BY "partition", "offset") AS reduced
FROM r GROUP BY key
"""

AGGREGATE_CHANGELOG_SQL = """
WITH r AS (
  SELECT DISTINCT "partition", "offset", ts, key, value FROM topic_records
  WHERE topic = 'agg-in' AND key IS NOT NULL AND value IS NOT NULL)
SELECT key, "partition", "offset", max(ts) OVER w AS ts, count(*) OVER w AS n_records,
       sum(length(value) + length(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))
           OVER w::BIGINT AS n_chars,
       string_agg(value, ' ') OVER w AS reduced
FROM r
WINDOW w AS (PARTITION BY key ORDER BY "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

COUNT_BY_DERIVED_KEY_SQL = """
WITH r AS (
  SELECT DISTINCT "partition", "offset", key FROM topic_records
  WHERE topic = 'agg-in' AND key IS NOT NULL AND value IS NOT NULL)
SELECT lower(regexp_replace(key, '^\\s+|\\s+$', '', 'g')) AS derived_key,
       count(*)::BIGINT AS n_records, count(DISTINCT key)::BIGINT AS n_keys
FROM r GROUP BY 1
"""


def upsert_latest_counts(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """Merges the count changelog into a keyed table and returns its current rows."""
    from keyedflow.operators.upsert import read_snapshot, upsert

    upsert(spark, table_dir, count_changelog(spark, data_dir), ["key"], ["ts", "partition", "offset"], ["value"])
    return read_snapshot(spark, table_dir).select("key", "value", "ts", "partition", "offset")


def spaced(so_far: str, value: str) -> str:
    """Joins two values, or two stretches of values, with a space."""
    return f"{so_far} {value}"


def reduce_with_function(spark: SparkSession, data_dir: str, reducer: Callable[[str, str], str] = spaced,
                         associative: bool | None = None) -> DataFrame:
    """Each integer key's values combined in log order by ``reducer(so far, next)``, starting from its first value.

    ``associative`` tells that the reducer may also combine stretches of values, which spreads a hot key over many
    tasks; by default only :func:`spaced` is taken to be so.
    """
    recs = non_null_records(read_topics(spark, data_dir, ["numbers-in"], "numbered_records", INT_KEY_TOPIC_SCHEMA))
    return A.reduce_by_key(recs.select("partition", "offset", "key", "value").distinct(), reducer,
                           associative=reducer is spaced if associative is None else associative)
