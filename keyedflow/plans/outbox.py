"""Publishing outbox requests to topics with keyed partitioning.

A request is rejected when it names no topic or its value exceeds the
message size limit in UTF-8 bytes; such data errors are reported per
request. Everything else is delivered: equal keys of a topic land in the
same partition (a hash of the key), keyless requests spread by request id,
and each partition numbers its records in request order after the offsets
already in the topic. Transport failures are not reported per row: the
write fails and the job stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.text import format_record
from keyedflow.operators.ordering import BLOCK_COL, with_block, sequence_numbers
from keyedflow.sources.topics import read_table

OUTBOX_SCHEMA = "request_id bigint, topic string, key int, value string, requested_ts timestamp"
MAX_MESSAGE_BYTES = 64_000
DEFAULT_PARTITIONS = 3


def delivery_outcome(requests: DataFrame, max_bytes: int = MAX_MESSAGE_BYTES) -> DataFrame:
    """Adds ``delivered`` and ``error`` to each request."""
    size = F.octet_length(F.encode(F.col("value"), "UTF-8"))
    no_topic = F.col("topic").isNull() | (F.col("topic") == "")
    too_big = F.coalesce(size > max_bytes, F.lit(False))
    error = (F.when(no_topic, F.lit("no topic given"))
             .when(too_big, F.format_string("value of %d bytes exceeds the %d-byte limit", size, F.lit(max_bytes))))
    return requests.withColumn("error", error).withColumn("delivered", F.col("error").isNull())


def assign_positions(delivered: DataFrame, n_partitions: int = DEFAULT_PARTITIONS,
                     end_offsets: DataFrame | None = None) -> DataFrame:
    """Partition by key hash and consecutive offsets in request order.

    Requests with ``delivered`` false get a null partition.
    ``end_offsets`` (``topic, partition, end_offset``) gives where each
    existing topic partition continues; absent partitions start at 0.
    """
    by_key = F.when(F.col("key").isNotNull(), F.pmod(F.hash("key"), F.lit(n_partitions))) \
        .otherwise(F.pmod(F.hash("request_id"), F.lit(n_partitions)))
    # Requests judged undeliverable get no partition (and so no real offset).
    part = (F.when(F.col("delivered"), by_key) if "delivered" in delivered.columns else by_key).cast("int")
    placed = with_block(delivered.withColumn("partition", part), "request_id")
    numbered = sequence_numbers(placed, ["topic", "partition"], "request_id", "_seq").drop(BLOCK_COL)
    if end_offsets is not None:
        numbered = numbered.join(end_offsets, ["topic", "partition"], "left")
    else:
        numbered = numbered.withColumn("end_offset", F.lit(None).cast("bigint"))
    return numbered.withColumn("offset", F.coalesce("end_offset", F.lit(0)) + F.col("_seq")).drop("_seq", "end_offset")


def publish_outbox(requests: DataFrame, n_partitions: int = DEFAULT_PARTITIONS,
                   end_offsets: DataFrame | None = None) -> DataFrame:
    """One report row per request: outcome, report text, error, partition, offset."""
    judged = delivery_outcome(requests)
    # One pass: failed requests get no partition, so they number among
    # themselves in a group of their own and their positions are dropped.
    placed = assign_positions(judged, n_partitions, end_offsets)
    ok = F.col("delivered")
    return placed.select(
        "request_id", "delivered",
        F.when(ok, format_record("key", "value")).alias("report"),
        "error", F.when(ok, F.col("partition")).alias("partition"), F.when(ok, F.col("offset")).alias("offset"),
        "topic", "key", "value", "requested_ts")


def outbox_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of publishing every outbox request."""
    requests = read_table(spark, data_dir, "outbox", OUTBOX_SCHEMA)
    return publish_outbox(requests).select("request_id", "delivered", "report", "error", "partition", "offset")


def existing_end_offsets(spark: SparkSession, topics_dir: str) -> DataFrame | None:
    """Where each topic partition already written under ``topics_dir`` continues."""
    from keyedflow.session import path_exists

    if not path_exists(spark, topics_dir):
        return None
    written = spark.read.parquet(topics_dir)
    return written.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def publish_to_folders(spark: SparkSession, data_dir: str, topics_dir: str, reject_dir: str,
                       n_partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Publishes the outbox after the records already in ``topics_dir``; returns the reports.

    The reports are checkpointed (into ``spark.checkpoint.dir``) before
    writing, so the rows written and the rows reported are the same.
    """
    from keyedflow.session import checkpoint_root

    checkpoint_root(spark)
    requests = read_table(spark, data_dir, "outbox", OUTBOX_SCHEMA)
    published = publish_outbox(requests, n_partitions, existing_end_offsets(spark, topics_dir)).checkpoint(eager=True)
    write_outbox(published, topics_dir, reject_dir)
    return published


def write_outbox(published: DataFrame, topics_dir: str, reject_dir: str) -> None:
    """Appends delivered records to their topic folders and failures to a reject table."""
    published.filter("delivered").select("topic", "partition", "offset", F.col("requested_ts").alias("ts"),
                                         "key", "value") \
        .write.mode("append").partitionBy("topic").parquet(topics_dir)
    published.filter(~F.col("delivered")).select("request_id", "topic", "key", "value", "error") \
        .write.mode("append").parquet(reject_dir)


def outbox_partition_load(spark: SparkSession, data_dir: str, n_partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """How delivered requests spread over topic partitions under keyed partitioning.

    Per topic and partition: records, distinct keys, UTF-8 bytes of the
    values and the offset range assigned. A partition far above the others
    points at a hot key.
    """
    requests = read_table(spark, data_dir, "outbox", OUTBOX_SCHEMA)
    delivered = publish_outbox(requests, n_partitions).filter("delivered")
    return delivered.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("key").alias("n_keys"),
        F.coalesce(F.sum(F.octet_length(F.encode("value", "UTF-8"))), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))
