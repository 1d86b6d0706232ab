"""Topics stored as tables of keyed records.

A topic record is one row of ``topic, partition, offset, ts, key, value``.
Offsets rise by one per record within a topic partition; order between
partitions means nothing. At-least-once delivery can store the same record
twice, so every job that counts or orders records first keeps one row per
record identity.

Offline, a topic is a Parquet folder with these columns. A deployment that
reads a live broker swaps :func:`read_topics` for Spark's Kafka source with the
same projection; that path needs the Kafka connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared schemas of the stored topic tables.
STRING_TOPIC_SCHEMA = "topic string, partition int, offset bigint, ts timestamp, key string, value string"
INT_KEY_TOPIC_SCHEMA = "topic string, partition int, offset bigint, ts timestamp, key int, value string"
RAW_TOPIC_SCHEMA = "topic string, partition int, offset bigint, ts timestamp, key binary, value binary"
AVRO_TOPIC_SCHEMA = "topic string, partition int, offset bigint, ts timestamp, key string, value binary"

RECORD_IDENTITY = ("topic", "partition", "offset")


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Reads a Parquet table; with ``schema``, its columns. A stored column that is missing or of another type is an error."""
    df = spark.read.parquet(table_path(data_dir, name))
    if schema is None:
        return df
    stored, declared = dict(df.dtypes), StructType.fromDDL(schema)
    wrong = [f"{f.name} is {stored.get(f.name, 'missing')}, not {f.dataType.simpleString()}"
             for f in declared if stored.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"table {name} doesn't match its declared schema: {'; '.join(wrong)}")
    return df.select(*declared.names)


def read_topics(
    spark: SparkSession,
    data_dir: str,
    topics: Iterable[str] | None = None,
    table: str = "topic_records",
    schema: str = STRING_TOPIC_SCHEMA,
) -> DataFrame:
    """Reads records of the given topics with their declared schema.

    The topic filter reaches the Parquet scan, so only matching row groups
    are decoded.
    """
    df = read_table(spark, data_dir, table, schema)
    if topics is not None:
        names = list(topics)
        df = df.filter(F.col("topic").isin(names) if len(names) > 1 else F.col("topic") == names[0])
    return df


def distinct_records(df: DataFrame, identity: Iterable[str] = RECORD_IDENTITY) -> DataFrame:
    """Keeps one row per record identity.

    Redelivered copies are equal in every column, so keeping one row per
    identity is the same as a distinct over the whole row. That runs as a
    hash aggregate, where a first-value dedupe on the identity alone would
    fall back to sorting, because its text buffers are not fixed-width.
    Project to the needed columns first: fewer columns hash faster. The
    shuffle hashes on the whole row, so hot keys cannot skew it.
    """
    names = set(df.columns)
    missing = [c for c in identity if c not in names]
    if missing:
        raise ValueError(f"identity columns {missing} are not in the records")
    return df.distinct()


def non_null_records(df: DataFrame, *cols: str) -> DataFrame:
    """Drops records with a null in any of ``cols`` (default key and value)."""
    names = cols or ("key", "value")
    cond = None
    for c in names:
        c_ok = F.col(c).isNotNull()
        cond = c_ok if cond is None else cond & c_ok
    return df.filter(cond)


def epoch_ms(ts_col: str = "ts"):
    """Record time in epoch milliseconds."""
    return F.unix_millis(F.col(ts_col))
