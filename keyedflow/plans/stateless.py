"""Stateless record jobs: routing, filtering, re-keying, copying, rendering.

Every job reads its topic with the declared schema, keeps one row per
record identity and applies column expressions only, so the whole job is
one scan, one dedupe exchange and code-generated projections.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.text import format_record, keyed_line, lower, reverse_code_points, upper
from keyedflow.operators import transforms as T
from keyedflow.session import scratch_dir
from keyedflow.sources.topics import INT_KEY_TOPIC_SCHEMA, distinct_records, read_topics

log = logging.getLogger(__name__)

STATELESS_TOPIC = "stateless-in"
COPY_TOPIC = "copy-in"
NUMBERS_TOPIC = "numbers-in"
BRANCH_PREFIX = "Split-"
A_BRANCH = "startsWithA"
DEFAULT_BRANCH = "everythingElse"


def _starts_with_a(k, v):
    return k.startswith("a")


def stateless_records(spark: SparkSession, data_dir: str, topic: str = STATELESS_TOPIC) -> DataFrame:
    return distinct_records(read_topics(spark, data_dir, [topic]))


def route_by_key_prefix(records: DataFrame) -> DataFrame:
    """The routing rule of the stateless job, in a single pass.

    Records whose key starts with lower-case 'a' keep only values starting
    with 'a' and become two records under the upper-cased key: the value
    upper-cased (pos 0), then lower-cased (pos 1). All other records, null
    keys included, pass through unchanged as pos 0. Expressed as one
    ``posexplode`` so the branches and their merge cost no second scan.
    """
    is_a = F.coalesce(F.col("key").startswith("a"), F.lit(False))
    keep = ~is_a | F.coalesce(F.col("value").startswith("a"), F.lit(False))
    k, v = F.col("key"), F.col("value")
    items = F.when(is_a, F.array(F.struct(upper(k).alias("k"), upper(v).alias("v")),
                                 F.struct(upper(k).alias("k"), lower(v).alias("v")))) \
        .otherwise(F.array(F.struct(k.alias("k"), v.alias("v"))))
    out = records.filter(keep).select("partition", "offset", "ts", F.posexplode(items).alias("pos", "_kv"))
    return out.select("partition", "offset", F.col("pos").cast("int").alias("pos"),
                      F.col("_kv.k").alias("key"), F.col("_kv.v").alias("value"), "ts")


def stateless_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes ``stateless-in`` by key prefix and merges the branches."""
    return route_by_key_prefix(stateless_records(spark, data_dir))


def branch_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels each ``stateless-in`` record with its branch.

    'Split-startsWithA' for keys starting with lower-case 'a', else
    'Split-everythingElse' (null keys included).
    """
    labelled = T.branch_labels(stateless_records(spark, data_dir), [(A_BRANCH, _starts_with_a)],
                               DEFAULT_BRANCH, prefix=BRANCH_PREFIX)
    return labelled.select("partition", "offset", "branch", "key", "value", "ts")


def write_branches(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Writes each branch of ``stateless-in`` to its own topic folder."""
    labelled = T.branch_labels(stateless_records(spark, data_dir), [(A_BRANCH, _starts_with_a)],
                               DEFAULT_BRANCH, prefix=BRANCH_PREFIX)
    labelled.write.mode("append").partitionBy("branch").parquet(out_dir)
    return {n: f"{out_dir.rstrip('/')}/branch={n}" for n in (BRANCH_PREFIX + A_BRANCH, BRANCH_PREFIX + DEFAULT_BRANCH)}


def filter_value_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of all topics whose value starts with lower-case 'a'.

    The filter runs before the dedupe (copies are identical, so the order
    does not matter) and reaches the Parquet scan as a pushed predicate.
    """
    recs = T.filter_records(read_topics(spark, data_dir), lambda k, v: v.startswith("a"))
    return distinct_records(recs).select("topic", "partition", "offset", "ts", "key", "value")


def flat_map_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two records per ``stateless-in`` record: value upper-cased, then lower-cased."""
    out = T.flat_map(stateless_records(spark, data_dir), lambda k, v: [(k, upper(v)), (k, lower(v))])
    return out.select("partition", "offset", "pos", "key", "value", "ts")


def map_upper_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """``stateless-in`` records with the key upper-cased."""
    out = T.map_records(stateless_records(spark, data_dir), lambda k, v: (upper(k), v))
    return out.select("partition", "offset", "key", "value", "ts")


def merge_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both join topics as one stream, every record kept with its topic."""
    left = read_topics(spark, data_dir, ["join-left"])
    right = read_topics(spark, data_dir, ["join-right"])
    # One dedupe after the merge: a single exchange instead of one per topic.
    return distinct_records(T.merge(left, right)).select("topic", "partition", "offset", "ts", "key", "value")


def peek_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routed stream, unchanged, with the number of records that went through in the log.

    The count is observed while the records are written, so nothing is read twice.
    """
    out = scratch_dir(spark, "routed")
    routed, seen = T.peek_observed(stateless_routing(spark, data_dir), "routed")
    routed.write.parquet(out)
    log.info("%d routed records passed through", seen.get["records"])
    return spark.read.parquet(out)


def topic_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct ``copy-in`` record, exactly as read."""
    recs = distinct_records(read_topics(spark, data_dir, [COPY_TOPIC]))
    return recs.select("partition", "offset", "ts", "key", "value")


def dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record identity of all string topics, read with the declared schema."""
    return distinct_records(read_topics(spark, data_dir)).select("topic", "partition", "offset", "ts", "key", "value")


def export_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record of the string topics as ``key<TAB>value``."""
    recs = distinct_records(read_topics(spark, data_dir))
    return recs.select("topic", "partition", "offset", keyed_line("key", "value").alias("line"))


def write_keyed_lines(lines: DataFrame, out_dir: str) -> None:
    """Writes one UTF-8 text folder per topic, lines in offset order per partition."""
    (lines.repartition("topic", "partition").sortWithinPartitions("topic", "partition", "offset")
     .select("topic", "line").write.mode("append").partitionBy("topic").text(out_dir))


def numbered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = read_topics(spark, data_dir, None, table="numbered_records", schema=INT_KEY_TOPIC_SCHEMA)
    return distinct_records(recs)


def reverse_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer-keyed topic with every value reversed by code point."""
    out = T.map_values(numbered_records(spark, data_dir), reverse_code_points)
    return out.select("partition", "offset", "ts", "key", "value")


def records_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renders each record of the integer-keyed topic with its metadata."""
    recs = numbered_records(spark, data_dir)
    return recs.select("topic", "partition", "offset",
                       format_record("key", "value", "topic", "partition", "offset").alias("line"))


def user_function_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs plain Python predicate, mapper and generator functions over records.

    Shows the fallback for logic that has no column expression: the
    functions run in Arrow-batched pandas UDFs. Here: keep ``stateless-in``
    records whose key has a vowel after the first letter (a Python test),
    title-case the value and emit it with its length as a second record.
    """
    recs = stateless_records(spark, data_dir)
    has_inner_vowel = T.python_predicate(lambda k, v: k is not None and any(c in "aeiou" for c in k[1:]))
    title = T.python_mapper(lambda v: v.title())
    kept = recs.filter(F.coalesce(has_inner_vowel(F.col("key"), F.col("value")), F.lit(False)))
    mapped = kept.withColumn("value", title(F.col("value")))
    out = T.flat_map(mapped, lambda k, v: [(k, v), (k, F.length(v).cast("string"))])
    return out.select("partition", "offset", "pos", "key", "value", "ts")


# Equivalent SQL (DuckDB dialect) for the jobs whose rules need no Unicode
# case mapping (DuckDB's case mapping differs from Java's for a few letters).
BRANCH_BY_PREFIX_SQL = """
SELECT DISTINCT "partition", "offset",
       CASE WHEN starts_with(key, 'a') THEN 'Split-startsWithA' ELSE 'Split-everythingElse' END AS branch,
       key, value, ts
FROM topic_records WHERE topic = 'stateless-in'
"""

FILTER_VALUE_PREFIX_SQL = """
SELECT DISTINCT topic, "partition", "offset", ts, key, value
FROM topic_records WHERE starts_with(value, 'a')
"""

MERGE_STREAMS_SQL = """
SELECT DISTINCT topic, "partition", "offset", ts, key, value
FROM topic_records WHERE topic IN ('join-left', 'join-right')
"""

TOPIC_COPY_SQL = """
SELECT DISTINCT "partition", "offset", ts, key, value FROM topic_records WHERE topic = 'copy-in'
"""

DEDUPE_REDELIVERIES_SQL = """
SELECT DISTINCT topic, "partition", "offset", ts, key, value FROM topic_records
"""

EXPORT_KEYED_LINES_SQL = """
SELECT DISTINCT topic, "partition", "offset", coalesce(key, 'null') || chr(9) || coalesce(value, 'null') AS line
FROM topic_records
"""

RECORDS_CONSUME_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       'key=' || coalesce(CAST(key AS VARCHAR), 'null') || ', value=' || coalesce(value, 'null')
       || ', topic=' || topic || ', partition=' || CAST("partition" AS VARCHAR)
       || ', offset=' || CAST("offset" AS VARCHAR) AS line
FROM numbered_records
"""
