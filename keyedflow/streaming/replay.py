"""Live windows over a recorded topic, replayed in the batches in which it arrived.

A live stream has one watermark for all partitions: the greatest record time of all earlier batches. Which records
are late thus depends on how the topic came in, which a table of arrivals tells: for each batch and partition,
the offset after the last record that was there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.aggregates import SEPARATOR, latest_by_key
from keyedflow.session import scratch_dir
from keyedflow.sources.topics import non_null_records, read_table, read_topics
from keyedflow.streaming.jobs import RECORD, run_in_batches, state_partitions, topic_stream

ARRIVALS_SCHEMA = "batch bigint, topic string, partition int, end_offset bigint"


def with_arrival(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Adds ``arrival``, the lowest batch whose end is above the record's offset; null for records that no batch had yet.

    A partition's batches are few, so they travel as one array per partition.
    """
    ends = arrivals.groupBy("topic", "partition").agg(F.collect_list(F.struct("batch", "end_offset")).alias("_ends"))
    held = F.filter("_ends", lambda end: end["end_offset"] > F.col("offset"))
    return records.join(ends, ["topic", "partition"], "left").withColumn("arrival", F.array_min(held)["batch"]).drop("_ends")


def run_live_windows(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, topic: str = "window-in",
                     size: str = "10 seconds", delay: str = "0 seconds", state_partitions: int | None = None) -> None:
    """Joins a topic's values per key and window, writing every window that a batch changes.

    A record is dropped when its window ends at or before the watermark, the greatest time of earlier batches minus ``delay``. Closed
    windows leave the state. A redelivered copy of a record changes nothing while its window is open.
    """
    records = non_null_records(topic_stream(spark, source_dir).where(F.col("topic") == topic)).withWatermark("ts", delay)
    parts = F.array_sort(F.collect_set(F.struct("partition", "offset", "value")))
    windows = records.groupBy("key", F.window("ts", size).alias("w")).agg(parts.alias("_parts")).select(
        "key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.array_join(F.col("_parts")["value"], SEPARATOR).alias("value"))
    conf = {"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {}
    run_in_batches(windows, checkpoint, out_dir, **conf)


def live_window_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last value of every window written by :func:`run_live_windows`."""
    return latest_by_key(spark.read.parquet(out_dir), ["key", "window_start", "window_end"], ["batch"], ["value"])


def window_stream_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second windows of ``window-in`` as a live stream would have given them.

    Each arrival is added to the stream's folder and processed to the end, the watermark included, before the next one comes;
    every run continues from the checkpoint of the one before.
    """
    work = scratch_dir(spark, "live-windows")
    records = non_null_records(read_topics(spark, data_dir, ["window-in"])).distinct()
    arrivals = read_table(spark, data_dir, "arrivals", ARRIVALS_SCHEMA)
    with_arrival(records, arrivals).write.partitionBy("arrival").parquet(f"{work}/arrivals")
    staged = spark.read.parquet(f"{work}/arrivals")
    partitions = state_partitions(staged)
    for row in staged.select("arrival").distinct().orderBy(F.col("arrival").asc_nulls_last()).collect():
        staged.where(F.col("arrival").eqNullSafe(row.arrival)).select("topic", *RECORD).write.mode("append").parquet(f"{work}/source")
        run_live_windows(spark, f"{work}/source", f"{work}/out", f"{work}/checkpoint", state_partitions=partitions)
    return live_window_results(spark, f"{work}/out")
