"""Jobs that decode and encode binary output topics.

The declared encoding of each topic lives in the ``topic_formats`` table.
That table has one row per topic, so it is small and fixed; joins against
it are left to the planner, which broadcasts it by its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions import binary as B
from keyedflow.sources.topics import RAW_TOPIC_SCHEMA, distinct_records, read_table, read_topics

WINDOWED_TOPIC = "window-out"
#: The last millisecond of the year 9999.
MAX_EPOCH_MS = 253_402_300_799_999
ENCODED_TOPICS = ("charcount-out", "count-out", "reduce-out")


def topic_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_formats",
                      "topic string, key_format string, value_format string, window_size_ms bigint")


def raw_records(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    return distinct_records(read_topics(spark, data_dir, topics, table="raw_topic_bytes", schema=RAW_TOPIC_SCHEMA))


def decode_typed(raw: DataFrame, formats: DataFrame) -> DataFrame:
    """Decodes string keys and string, int or long values by each topic's format.

    Only the column of the topic's value format is filled. ``ok`` is false
    (value null) for an int or long of the wrong length; a null value is a
    deletion and decodes fine. ``reason`` explains a failure.
    """
    fmt = formats.filter((F.col("key_format") == "string") & F.col("value_format").isin("string", "int", "long")) \
        .select("topic", "value_format")
    joined = raw.join(fmt, "topic")
    vf, v = F.col("value_format"), F.col("value")
    size = F.octet_length(v)
    bad_size = ((vf == "int") & (size != B.INT_BYTES)) | ((vf == "long") & (size != B.LONG_BYTES))
    ok = v.isNull() | ~bad_size
    return joined.select(
        "topic", "partition", "offset", "ts",
        B.utf8_text("key").alias("key"),
        F.when(ok & (vf == "int"), B.be_int(v)).alias("value_int"),
        F.when(ok & (vf == "long"), B.be_long(v)).alias("value_long"),
        F.when(vf == "string", B.utf8_text(v)).alias("value_string"),
        ok.alias("ok"),
        F.when(~ok, F.format_string("%s value of %d bytes", vf, size)).alias("reason"),
        F.col("key").alias("key_bytes"), F.col("value").alias("value_bytes"), "value_format",
    )


def decode_binary_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed keys and values of the string, int and long output topics."""
    decoded = decode_typed(raw_records(spark, data_dir), topic_formats(spark, data_dir))
    return decoded.select("topic", "partition", "offset", "ts", "key", "value_int", "value_long", "value_string", "ok")


def write_decoded(decoded: DataFrame, out_dir: str, reject_dir: str) -> None:
    """Writes decoded records and, separately, failures with their reason."""
    decoded.filter("ok").drop("reason", "key_bytes", "value_bytes", "value_format") \
        .write.mode("append").parquet(out_dir)
    decoded.filter(~F.col("ok")).select("topic", "partition", "offset", "ts", "key_bytes", "value_bytes", "reason") \
        .write.mode("append").parquet(reject_dir)


def encode_typed(decoded: DataFrame) -> DataFrame:
    """Encodes decoded records back to bytes by their value format."""
    vf = F.col("value_format")
    value = (F.when(vf == "int", B.int_be_bytes("value_int"))
             .when(vf == "long", B.long_be_bytes("value_long"))
             .otherwise(B.utf8_bytes("value_string")))
    return decoded.select("topic", "partition", "offset", B.utf8_bytes("key").alias("key"), value.alias("value"))


def encode_binary_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the changelog topics: decode, then encode by the declared formats.

    Covers records that decode cleanly and whose text bytes are valid UTF-8,
    so the encoded bytes equal the stored ones.
    """
    decoded = decode_typed(raw_records(spark, data_dir, list(ENCODED_TOPICS)), topic_formats(spark, data_dir))
    text_ok = (F.col("key_bytes").isNull() | B.is_valid_utf8("key_bytes")) & (
        (F.col("value_format") != "string") | F.col("value_bytes").isNull() | B.is_valid_utf8("value_bytes"))
    return encode_typed(decoded.filter(F.col("ok") & text_ok))


def decode_windowed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed topic records split into key text, window start and end."""
    raw = raw_records(spark, data_dir, [WINDOWED_TOPIC])
    sizes = topic_formats(spark, data_dir).filter(F.col("topic") == WINDOWED_TOPIC).select("topic", "window_size_ms")
    joined = raw.join(sizes, "topic", "left")
    k = F.col("key")
    ok = k.isNotNull() & (F.octet_length(k) >= B.LONG_BYTES)
    start_ms = B.windowed_key_start_ms(k)
    # Plain text read as a window start can lie beyond what a timestamp holds; its bounds are then null.
    is_time = ok & start_ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS)
    return joined.select(
        "partition", "offset", "ts",
        F.when(ok, B.windowed_key_text(k)).alias("key"),
        F.when(is_time, F.timestamp_millis(start_ms)).alias("window_start"),
        F.when(is_time, F.timestamp_millis(start_ms + F.col("window_size_ms"))).alias("window_end"),
        B.utf8_text("value").alias("value"),
        ok.alias("ok"),
    )


def binary_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of each binary topic partition: copies, deletions and undecodable bytes.

    Per topic and partition: stored rows, distinct records, redelivered
    copies, deletions (null values), null keys, keys that are not valid
    UTF-8, and values whose size does not fit the topic's declared int or
    long format. Copies share every flag, so records are counted by a first
    aggregation on (identity, flags) and summed per partition in a second;
    both aggregate partially before shuffling.
    """
    raw = read_topics(spark, data_dir, None, table="raw_topic_bytes", schema=RAW_TOPIC_SCHEMA)
    fmt = topic_formats(spark, data_dir).select("topic", "value_format")
    size = F.octet_length("value")
    bad_size = (((F.col("value_format") == "int") & (size != B.INT_BYTES))
                | ((F.col("value_format") == "long") & (size != B.LONG_BYTES)))
    flagged = raw.join(fmt, "topic", "left").select(
        "topic", "partition", "offset",
        F.col("value").isNull().alias("deletion"),
        F.col("key").isNull().alias("null_key"),
        (F.col("key").isNotNull() & ~B.is_valid_utf8("key")).alias("bad_key"),
        F.coalesce(bad_size, F.lit(False)).alias("bad_size"))
    per_record = flagged.groupBy(*flagged.columns).agg(F.count(F.lit(1)).alias("_rows"))

    def n(flag):
        return F.count(F.when(F.col(flag), 1)).cast("bigint")

    return per_record.groupBy("topic", "partition").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("bigint").alias("n_redelivered"),
        n("deletion").alias("n_deletions"),
        n("null_key").alias("n_null_keys"),
        n("bad_key").alias("n_invalid_keys"),
        n("bad_size").alias("n_bad_size"))
