"""Console-producer style ingest of ``key:value`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.ordering import BLOCK_COL, sequence_numbers, with_block
from keyedflow.sources.console import KEY_SEPARATOR, parse_keyed_lines
from keyedflow.sources.topics import read_table

LINES_SCHEMA = "file string, line_no bigint, topic string, line string"


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every console line with its parts."""
    return parse_keyed_lines(read_table(spark, data_dir, "console_lines", LINES_SCHEMA))


def ingest_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each console line split at its first colon, or rejected without one."""
    return parsed_lines(spark, data_dir).select("file", "line_no", "topic", "accepted", "key", "value")


def place_lines(accepted: DataFrame, n_partitions: int = 3, end_offsets: DataFrame | None = None) -> DataFrame:
    """Turns accepted lines into topic records: key-hash partition, offsets in line order.

    Within a topic partition, offsets follow the files in name order and
    each file's lines in order, continuing after ``end_offsets`` (``topic,
    partition, end_offset``) where given. Numbering runs per block of lines,
    so even one very large file is numbered in parallel.
    """
    placed = with_block(accepted.withColumn("partition", F.pmod(F.hash("key"), F.lit(n_partitions)).cast("int")),
                        "line_no")
    numbered = sequence_numbers(placed, ["topic", "partition"], "line_no", "_seq", ["file", BLOCK_COL]).drop(BLOCK_COL)
    if end_offsets is not None:
        numbered = numbered.join(end_offsets, ["topic", "partition"], "left")
    else:
        numbered = numbered.withColumn("end_offset", F.lit(None).cast("bigint"))
    return numbered.withColumn("offset", F.coalesce("end_offset", F.lit(0)) + F.col("_seq")) \
        .drop("_seq", "end_offset")


def write_ingested(parsed: DataFrame, topics_dir: str, reject_dir: str, n_partitions: int = 3) -> None:
    """Appends accepted lines as records of their topics and rejected lines, with a reason, to a reject table.

    ``parsed`` is as :func:`parsed_lines` returns it. Offsets continue after the records already in ``topics_dir``; the
    records' time is that of the ingest.
    """
    from keyedflow.plans.outbox import existing_end_offsets

    spark = parsed.sparkSession
    placed = place_lines(parsed.filter("accepted"), n_partitions, existing_end_offsets(spark, topics_dir))
    placed.select("topic", "partition", "offset", F.current_timestamp().alias("ts"), "key", "value", "file", "line_no") \
        .write.mode("append").partitionBy("topic").parquet(topics_dir)
    reason = F.when(F.col("line").isNull(), "no text").otherwise(f"no {KEY_SEPARATOR!r} in the line")
    parsed.filter(~F.coalesce("accepted", F.lit(False))).select("file", "line_no", "topic", "line", reason.alias("error")) \
        .write.mode("append").parquet(reject_dir)


# Equivalent SQL (DuckDB dialect) for splitting console lines.
INGEST_KEYED_LINES_SQL = """
WITH l AS (SELECT file, line_no, topic, regexp_replace(line, '\\r$', '') AS text FROM console_lines)
SELECT file, line_no, topic, strpos(text, ':') > 0 AS accepted,
       CASE WHEN strpos(text, ':') > 0 THEN substr(text, 1, strpos(text, ':') - 1) END AS key,
       CASE WHEN strpos(text, ':') > 0 THEN substr(text, strpos(text, ':') + 1) END AS value
FROM l
"""
