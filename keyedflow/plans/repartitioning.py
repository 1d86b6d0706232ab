"""Copies topics into topics with another number of partitions, equal keys together.

A key whose records lie in several partitions has no log order of its own. After the copy
every key has one partition, and records of one source partition keep their order there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.ordering import BLOCK_COL, sequence_numbers, with_block
from keyedflow.session import scratch_dir
from keyedflow.sources.topics import distinct_records, read_topics

PARTITIONS = 3


def repartition_records(records: DataFrame, n_partitions: int = PARTITIONS) -> DataFrame:
    """Adds ``new_partition``, a hash of the key, and ``new_offset``, which counts from 0 without gaps.

    ``records`` must be distinct. New partitions hold the source partitions one after the other, each in offset order; records
    without a key are spread by their position. Numbering runs per block of offsets, so a large partition is numbered by many tasks.
    """
    by_key = F.when(F.col("key").isNotNull(), F.hash("key")).otherwise(F.hash("partition", "offset"))
    placed = with_block(records.withColumn("new_partition", F.pmod(by_key, F.lit(n_partitions)).cast("int")))
    return sequence_numbers(placed, ["topic", "new_partition"], "offset", "new_offset", ["partition", BLOCK_COL]).drop(BLOCK_COL)


def write_repartitioned(records: DataFrame, out_dir: str) -> None:
    """Writes each topic with its new partitions and offsets, as a topic table that other jobs read."""
    records.select("topic", F.col("new_partition").alias("partition"), F.col("new_offset").alias("offset"), "ts", "key", "value",
                   F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset")) \
        .write.mode("append").partitionBy("topic").parquet(out_dir)


def topic_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The string topics copied into topics of three partitions: where each record came from and where it went."""
    out = scratch_dir(spark, "repartitioned")
    write_repartitioned(repartition_records(distinct_records(read_topics(spark, data_dir))), out)
    return spark.read.parquet(out).select(
        F.col("topic").cast("string").alias("topic"), F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
        "ts", "key", "value", F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"))
