"""Live topics through Spark's Kafka connector.

The record layout matches the Parquet topic folders, so every job runs on
either. Keys and values arrive as bytes and are decoded with the column
codecs of :mod:`keyedflow.functions.binary` according to the topic's
declared formats. This path needs the ``spark-sql-kafka`` package on the
classpath; it is not exercised by the test suite, which runs without it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions import binary as B

_DECODERS = {"string": B.utf8_text, "int": B.be_int, "long": B.be_long}
_ENCODERS = {"string": B.utf8_bytes, "int": B.int_be_bytes, "long": B.long_be_bytes}


def _decode(col: str, fmt: str) -> Column:
    if fmt == "binary":
        return F.col(col)
    return _DECODERS[fmt](col)


def kafka_records(spark: SparkSession, servers: str, topics: list[str], key_format: str = "string",
                  value_format: str = "string", starting: str = "earliest", stream: bool = True,
                  **options: str) -> DataFrame:
    """Reads topics as ``topic, partition, offset, ts, key, value`` records.

    ``starting`` is ``earliest`` (replay from the first record) or ``latest``
    (only new records); a streaming query's checkpoint overrides it on
    restart. Extra ``options`` pass through (for example security settings).
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("subscribe", ",".join(topics)).option("startingOffsets", starting)
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"),
        _decode("key", key_format).alias("key"), _decode("value", value_format).alias("value"))


def to_kafka(records: DataFrame, key_format: str = "string", value_format: str = "string",
             topic_col: str = "topic") -> DataFrame:
    """Encodes records into the ``topic, key, value`` columns the Kafka sink writes."""
    key = F.col("key") if key_format == "binary" else _ENCODERS[key_format]("key")
    value = F.col("value") if value_format == "binary" else _ENCODERS[value_format]("value")
    return records.select(F.col(topic_col).alias("topic"), key.alias("key"), value.alias("value"))
