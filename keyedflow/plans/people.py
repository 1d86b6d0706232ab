"""Publishing and ingesting Avro-encoded people with an evolving schema.

People are staged as loosely typed rows, validated, encoded as Avro with
the newest registered schema and published keyed by id. Readers resolve
each record's writer schema from its framing (registry id or fingerprint)
and read it with version 2, so older records gain defaulted fields.

The schema registry has one row per schema version: it is small however
much data flows. Only the reader schema text, one
string, is read on the Spark driver, to fix the output type of the decoder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions import avro
from keyedflow.functions.text import json_object
from keyedflow.operators.aggregates import latest_by_key
from keyedflow.operators.conform import conform_records
from keyedflow.operators.history import version_history
from keyedflow.operators.offsets import placed_behind
from keyedflow.operators.upsert import read_snapshot, upsert, versions
from keyedflow.session import checkpoint_root, path_exists, scratch_dir, ship_to_executors
from keyedflow.sources.topics import AVRO_TOPIC_SCHEMA, distinct_records, read_table, read_topics

REGISTRY_SCHEMA = "schema_id int, subject string, version int, schema_json string"
PERSON_ROWS_SCHEMA = ("row_id bigint, id string, first_name string, last_name string, email string, "
                      "twitter string, loaded_ts timestamp")
PEOPLE_SUBJECT = "people-value"
PEOPLE_TOPIC = "people"
PUBLISHED_VERSION = 2
PARTITIONS = 3
PERSON_FIELDS = ("id", "first_name", "last_name", "email", "twitter")


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered schemas with the fingerprint of each."""
    ship_to_executors(spark)
    reg = read_table(spark, data_dir, "registry_schemas", REGISTRY_SCHEMA)
    return reg.withColumn("fingerprint", avro.schema_fingerprint("schema_json"))


def subject_schema(reg: DataFrame, subject: str, version: int | None = None) -> tuple[int, str]:
    """``(schema_id, schema_json)`` of a subject's given or newest version."""
    rows = reg.filter(F.col("subject") == subject)
    if version is not None:
        rows = rows.filter(F.col("version") == version)
    row = rows.orderBy(F.col("version").desc()).select("schema_id", "schema_json").first()
    if row is None:
        raise ValueError(f"no schema registered for subject {subject!r}")
    return row["schema_id"], row["schema_json"]


# ---------------------------------------------------------------------------
# Publish


def validate_people(rows: DataFrame, schema_json: str) -> DataFrame:
    """Typed person fields conformed to ``schema_json``, plus ``error``.

    ``id`` must be a base-10 integer within 32 bits (surrounding white space
    allowed); names and e-mail are required and kept exactly; a null
    ``twitter`` takes the schema default.
    """
    return conform_records(rows, schema_json, keep=["row_id", "loaded_ts"])


def avro_person_body(fields=PERSON_FIELDS):
    """Avro binary body of a person: the id as a varint, then each text field."""
    parts = [avro.avro_int(f) if f == "id" else avro.avro_string(f) for f in fields]
    return F.concat(*parts)


def encode_people(validated: DataFrame, schema_id: int, framing: str = "registry",
                  fingerprint: str | None = None) -> DataFrame:
    """Key and framed Avro value of accepted rows; nulls for rejected ones.

    ``framing`` is ``"registry"`` (byte 0 and the schema id) or
    ``"single_object"`` (C3 01 and the schema fingerprint, given as hex).
    """
    body = avro_person_body()
    if framing == "registry":
        value = avro.registry_frame(F.lit(schema_id), body)
    elif framing == "single_object":
        if not fingerprint:
            raise ValueError("single-object framing needs the schema fingerprint")
        value = avro.single_object_frame(F.lit(fingerprint), body)
    else:
        raise ValueError(f"unknown framing {framing!r}")
    ok = F.col("error").isNull()
    return validated.select(
        "row_id", ok.alias("accepted"),
        F.when(ok, F.col("id").cast("string")).alias("key"),
        F.when(ok, value).alias("value"),
        "error", "loaded_ts")


def encoded_people(spark: SparkSession, data_dir: str, framing: str = "registry") -> DataFrame:
    """Validated staged people encoded with version 2 of the people schema."""
    rows = distinct_records(read_table(spark, data_dir, "person_rows", PERSON_ROWS_SCHEMA), ["row_id"])
    schema_id, schema_json = subject_schema(registry(spark, data_dir), PEOPLE_SUBJECT, PUBLISHED_VERSION)
    return encode_people(validate_people(rows, schema_json), schema_id, framing, avro.fingerprint_hex(schema_json))


def people_publish(spark: SparkSession, data_dir: str, framing: str = "registry") -> DataFrame:
    """What publishing makes of every staged person: key and value, or the reason for rejecting the row."""
    return encoded_people(spark, data_dir, framing).select("row_id", "accepted", "key", "value", "error")


def place_people(accepted: DataFrame, existing: DataFrame, n_partitions: int = PARTITIONS) -> DataFrame:
    """Accepted people as records of the topic, behind its ``existing`` ones.

    Equal keys share a partition. Offsets continue after those of the partition, in order of staging time, then row. All get one
    time, just after the newest existing record, so that a key's newest record is its last staged one.
    """
    return placed_behind(accepted, existing, ["loaded_ts", "row_id"], n_partitions).select(
        F.lit(PEOPLE_TOPIC).alias("topic"), "partition", "offset", "ts", "key", "value", "row_id")


def _behind(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """The rows whose ``row_id`` isn't in a folder yet."""
    return rows.join(spark.read.parquet(folder).select("row_id").distinct(), "row_id", "left_anti") if path_exists(spark, folder) else rows


def publish_people(spark: SparkSession, data_dir: str, topic_dir: str, reject_dir: str) -> None:
    """Publishes the staged people that weren't published before, behind all records of the people topic.

    The topic is the stored one and what earlier runs wrote to ``topic_dir``. Published records and rejected rows keep their
    ``row_id``, which is how a rerun knows them.
    """
    existing = people_topic(spark, data_dir, topic_dir).select("partition", "offset", "ts")
    encoded = encoded_people(spark, data_dir)
    _behind(spark, reject_dir, encoded.where("not accepted")).select("row_id", "error").write.mode("append").parquet(reject_dir)
    place_people(_behind(spark, topic_dir, encoded.where("accepted")), existing).write.mode("append").parquet(topic_dir)


# ---------------------------------------------------------------------------
# Ingest


def decode_people(payloads: DataFrame, reg: DataFrame, reader_json: str) -> DataFrame:
    """Decodes framed Avro values with their writer schema, read with ``reader_json``.

    Adds ``ok``, ``deleted`` (null value), ``schema_id`` (the writer's
    registry id when known), the reader's fields and ``error``.
    """
    ship_to_executors(payloads.sparkSession)
    v = F.col("value")
    kind = avro.frame_kind(v)
    framed = payloads.withColumns({
        "_kind": kind,
        "_hdr_id": F.when(kind == "registry", avro.frame_schema_id(v)),
        "_fp": F.when(kind == "single_object", avro.frame_fingerprint(v)),
        "_body": avro.frame_body(v),
    })
    # one schema may be registered under several subjects
    by_fp = reg.groupBy(F.col("fingerprint").alias("_fp")).agg(F.min("schema_id").alias("_fp_id"))
    resolved = framed.join(by_fp, "_fp", "left").withColumn("_sid", F.coalesce("_hdr_id", "_fp_id"))
    by_id = reg.select(F.col("schema_id").alias("_sid"), F.col("schema_json").alias("_writer")).dropDuplicates(["_sid"])
    resolved = resolved.join(by_id, "_sid", "left")

    decode = avro.decoder_udf(reader_json)
    d = F.when(v.isNotNull() & F.col("_writer").isNotNull(), decode(F.col("_body"), F.col("_writer")))
    with_d = resolved.withColumn("_d", d)
    error = (F.when(v.isNull(), F.lit(None).cast("string"))
             .when(F.col("_kind").isNull(), F.lit("unknown framing"))
             .when(F.col("_writer").isNull(), F.lit("unknown schema"))
             .otherwise(F.col("_d.error")))
    ok = error.isNull()
    reader_names = [f[0] for f in avro.reader_fields(reader_json)]
    fields = [F.when(ok, F.col("_d")[n]).alias(n) for n in reader_names]
    return with_d.select(
        *payloads.columns,
        ok.alias("ok"), v.isNull().alias("deleted"),
        F.when(v.isNotNull() & F.col("_writer").isNotNull(), F.col("_sid")).alias("schema_id"),
        *fields, error.alias("error"))


def people_topic(spark: SparkSession, data_dir: str, topic_dir: str | None = None) -> DataFrame:
    """The records of the people topic: the stored ones and, if there are any, those published to ``topic_dir``.

    ``published`` tells them apart.
    """
    stored = distinct_records(read_topics(spark, data_dir, None, table="person_payloads", schema=AVRO_TOPIC_SCHEMA)) \
        .withColumn("published", F.lit(False))
    if topic_dir is None or not path_exists(spark, topic_dir):
        return stored
    published = spark.read.parquet(topic_dir).drop("row_id").withColumn("published", F.lit(True))
    return stored.unionByName(published)


def decoded_topic(spark: SparkSession, data_dir: str, topic: DataFrame) -> DataFrame:
    """Records of the people topic, read with version 2 of the schema."""
    reg = registry(spark, data_dir)
    return decode_people(topic, reg, subject_schema(reg, PEOPLE_SUBJECT, PUBLISHED_VERSION)[1])


def ingested_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_topic(spark, data_dir, people_topic(spark, data_dir))


def people_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every people record decoded and read with version 2 of the schema."""
    return ingested_people(spark, data_dir).select(
        "partition", "offset", "ts", "key", "ok", "schema_id", *PERSON_FIELDS)


def person_json(cols=PERSON_FIELDS):
    """Compact JSON text of a decoded person, fields in schema order."""
    return json_object([(n, F.col(n), "number" if n == "id" else "string") for n in cols])


def people_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded person as one line of compact JSON."""
    ok = ingested_people(spark, data_dir).filter(F.col("ok") & ~F.col("deleted"))
    return ok.select("partition", "offset", person_json().alias("json"))


def current_people(ingested: DataFrame, *cols: str) -> DataFrame:
    """The latest record per key that isn't a deletion; ``cols`` are kept beside the fields and the time."""
    known = ingested.filter(F.col("key").isNotNull() & F.col("ok"))
    latest = latest_by_key(known, ["key"], ["ts", "partition", "offset"], ["deleted", "ts", *PERSON_FIELDS, *cols])
    return latest.filter(~F.col("deleted")).select("key", *PERSON_FIELDS, F.col("ts").alias("updated_ts"), *cols)


def people_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current people table: latest record per key, deletions applied."""
    return current_people(ingested_people(spark, data_dir))


def refresh_people(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Publishes staged people, reads the whole topic back and returns the current people.

    Writes under ``out_dir``: ``topic`` and ``rejected`` (see :func:`publish_people`), and the stored records that
    can't be decoded, each once, with the reason (``undecodable``). ``published`` says whether a person came from the staged rows.
    """
    out_dir = out_dir.rstrip("/")
    publish_people(spark, data_dir, f"{out_dir}/topic", f"{out_dir}/rejected")
    ingested = decoded_topic(spark, data_dir, people_topic(spark, data_dir, f"{out_dir}/topic"))
    broken, known = ingested.where("not ok").select("partition", "offset", "ts", "key", "value", "error"), f"{out_dir}/undecodable"
    if path_exists(spark, known):
        broken = broken.join(spark.read.parquet(known).select("partition", "offset"), ["partition", "offset"], "left_anti")
    broken.write.mode("append").parquet(known)
    return current_people(ingested, "published")


def people_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current people after all staged ones were published behind the topic's records."""
    return refresh_people(spark, data_dir, scratch_dir(spark, "people")).select("key", *PERSON_FIELDS, "published")


def upgrade_people(ingested: DataFrame, schema_id: int) -> DataFrame:
    """Every decodable record with its value in the newest form: registry framing and version 2. Deletions stay."""
    value = F.when(~F.col("deleted"), avro.registry_frame(F.lit(schema_id), avro_person_body()))
    return ingested.where("ok").select("partition", "offset", "ts", "key", value.alias("value"))


def people_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people topic rewritten so that no record needs version 1 of the schema."""
    schema_id, _ = subject_schema(registry(spark, data_dir), PEOPLE_SUBJECT, PUBLISHED_VERSION)
    return upgrade_people(ingested_people(spark, data_dir), schema_id)


def upsert_people(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """Merges the decoded people topic into a keyed people table; returns its current rows."""
    ing = ingested_people(spark, data_dir).filter(F.col("key").isNotNull() & F.col("ok"))
    upsert(spark, table_dir, ing, ["key"], ["ts", "partition", "offset"], list(PERSON_FIELDS))
    return read_snapshot(spark, table_dir).select("key", *PERSON_FIELDS, F.col("ts").alias("updated_ts"))


def write_people_history(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """Brings the history table up to date with the people topic and returns its rows.

    Only versions that are new, ended or gone since the last run are merged, so a run over the same records leaves the
    table as it is. A record that arrives late may split or remove versions written before.
    """
    checkpoint_root(spark)
    known = ingested_people(spark, data_dir).where("key is not null and ok")
    history = version_history(known, PERSON_FIELDS).checkpoint()
    written, version, parts = read_snapshot(spark, table_dir), ["key", "valid_from"], ["valid_to", *PERSON_FIELDS]
    changed = history.withColumn("deleted", F.lit(False))
    if written is not None:
        written = written.select(history.columns)
        gone = written.join(history, version, "left_anti").withColumn("deleted", F.lit(True))
        changed = history.exceptAll(written).withColumn("deleted", F.lit(False)).union(gone).checkpoint()
        if changed.isEmpty():
            return written
    revision = F.lit(len(versions(spark, table_dir, unfinished=True))).alias("revision")
    upsert(spark, table_dir, changed.select("*", revision), version, ["revision"], parts)
    return read_snapshot(spark, table_dir).select(history.columns)


def people_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each person's data with the time from which and until which it held."""
    return write_people_history(spark, data_dir, scratch_dir(spark, "people-history"))
