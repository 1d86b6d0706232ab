"""Avro container files read and written with explicit schemas.

Spark's built-in Avro file format resolves each file's writer schema
against a given reader schema: fields are matched by name and a field the
writer lacks takes the reader's default. That is the file counterpart of
decoding schema-tagged topic records (:mod:`keyedflow.functions.avro`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AVRO_FILE_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_avro_files(spark: SparkSession, path: str, reader_schema_json: str | None = None) -> DataFrame:
    """Reads Avro files, resolved to ``reader_schema_json`` when given."""
    reader = spark.read.format(AVRO_FILE_FORMAT)
    if reader_schema_json:
        reader = reader.option("avroSchema", reader_schema_json)
    return reader.load(path)


def write_avro_files(df: DataFrame, path: str, writer_schema_json: str | None = None, mode: str = "append") -> None:
    """Writes a DataFrame as Avro files with the given writer schema."""
    writer = df.write.format(AVRO_FILE_FORMAT).mode(mode)
    if writer_schema_json:
        writer = writer.option("avroSchema", writer_schema_json)
    writer.save(path)
