"""Known cases of the record operators and hand-derived edge cases, on small built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyedflow.functions import avro
from keyedflow.functions.text import format_record
from keyedflow.operators import aggregates as A
from keyedflow.operators import transforms as T
from keyedflow.operators import windows as W
from keyedflow.operators.joins import all_join_types
from keyedflow.plans.outbox import publish_outbox
from keyedflow.plans.stateless import route_by_key_prefix

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
TOPIC_DDL = "topic string, partition int, offset bigint, ts timestamp, key string, value string"


def at(ms: int) -> dt.datetime:
    return BASE + dt.timedelta(milliseconds=ms)


def records(spark, rows, topic="t"):
    data = [(topic, p, o, at(t), k, v) for (p, o, t, k, v) in rows]
    return spark.createDataFrame(data, TOPIC_DDL)


def test_reverse_value(spark):
    df = spark.createDataFrame([(1, "reverse")], "key int, value string")
    out = T.map_values(df, F.reverse).collect()
    assert [(r.key, r.value) for r in out] == [(1, "esrever")]


def test_consumed_record_line(spark):
    df = spark.createDataFrame([("test_topic", 0, 1, 2, "Test value")],
                               "topic string, partition int, offset bigint, key int, value string")
    line = df.select(format_record("key", "value", "topic", "partition", "offset")).first()[0]
    assert line == "key=2, value=Test value, topic=test_topic, partition=0, offset=1"


def test_publish_reports_success_and_failure(spark):
    ddl = "request_id bigint, topic string, key int, value string, requested_ts timestamp"
    rows = [(1, "test_topic", 1, "Test Data", at(0)), (2, "", 2, "Test Data 2", at(1))]
    out = {r.request_id: r for r in publish_outbox(spark.createDataFrame(rows, ddl)).collect()}
    assert out[1].delivered and out[1].report == "key=1, value=Test Data" and out[1].error is None
    assert out[1].partition is not None and out[1].offset == 0
    assert not out[2].delivered and out[2].report is None and out[2].error


def test_stateless_routing_edge_cases(spark):
    df = records(spark, [(0, 1, 0, "apple", "aBc"), (0, 2, 0, "apple", "xyz"), (0, 3, 0, "apple", "Abc"),
                         (0, 4, 0, "Apple", "abc"), (0, 5, 0, None, "abc")])
    out = sorted((r.offset, r.pos, r.key, r.value) for r in route_by_key_prefix(df).collect())
    assert out == [(1, 0, "APPLE", "ABC"), (1, 1, "APPLE", "abc"), (4, 0, "Apple", "abc"), (5, 0, None, "abc")]


def test_aggregate_changelog_edge_cases(spark):
    df = records(spark, [(0, 1, 2000, "a", "hi"), (0, 2, 3000, "b", "x😀"), (0, 3, 1000, "a", "there"),
                         (0, 4, 4000, "a", None), (0, 5, 5000, None, "z")])
    recs = df.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    out = sorted((r.offset, r.key, r.n_chars, r.n_records, r.reduced, r.ts) for r in A.key_changelog(recs).collect())
    assert [(o, k, c, n, s) for o, k, c, n, s, _ in out] == [
        (1, "a", 2, 1, "hi"), (2, "b", 3, 1, "x😀"), (3, "a", 7, 2, "hi there")]
    assert out[2][5] == at(2000).replace(tzinfo=None) or out[2][5].timestamp() == at(2000).timestamp()


def test_join_bounds(spark):
    left = records(spark, [(0, 1, 0, "a", "L1"), (0, 2, 0, "b", "L2"), (0, 3, 0, "c", "L3")])
    right = records(spark, [(0, 1, 300000, "a", "R1"), (0, 2, 300001, "b", "R2"), (0, 3, 300002, "d", "R3")])
    out = sorted((r.join_type, r.key, r.value) for r in all_join_types(left, right, 300000).collect())
    assert out == sorted([
        ("inner", "a", "left=L1, right=R1"),
        ("left", "a", "left=L1, right=R1"), ("left", "b", "left=L2, right=null"), ("left", "c", "left=L3, right=null"),
        ("outer", "a", "left=L1, right=R1"), ("outer", "b", "left=L2, right=null"),
        ("outer", "c", "left=L3, right=null"), ("outer", "b", "left=null, right=R2"),
        ("outer", "d", "left=null, right=R3")])
    swapped = sorted((r.join_type, r.key) for r in all_join_types(right, left, 300000).collect()
                     if r.join_type == "inner")
    assert swapped == [("inner", "a")]


def test_windowed_reduce_drops_late_record(spark):
    df = records(spark, [(0, 1, 1000, "a", "x"), (0, 2, 9999, "a", "y"), (0, 3, 5000, "a", "z"),
                         (0, 4, 10000, "b", "p"), (0, 5, 9000, "a", "late")])
    windowed = W.windowed_records(df, 10000)
    changelog = sorted((r.offset, r.key, r.value) for r in W.window_changelog(windowed.filter(~F.col("late"))).collect())
    assert changelog == [(1, "a", "x"), (2, "a", "x y"), (3, "a", "x y z"), (4, "b", "p")]
    late = [r.offset for r in windowed.filter("late").collect()]
    assert late == [5]


def test_avro_body_and_framing(spark):
    # a made-up person
    df = spark.createDataFrame([(1, "A", "B", "a@example.com")], "id int, f string, l string, e string")
    body = F.concat(avro.avro_int("id"), avro.avro_string("f"), avro.avro_string("l"), avro.avro_string("e"))
    r = df.select(F.lower(F.hex(body)), F.lower(F.hex(avro.registry_frame(F.lit(1), body)))).first()
    assert r[0] == "02024102421a61406578616d706c652e636f6d"
    assert r[1] == "0000000001" + r[0]


def test_avro_reads_old_writer_with_new_reader():
    v1 = ('{"type": "record", "name": "Person", "namespace": "example.staff", "fields": ['
          '{"name": "id", "type": "int"}, {"name": "first_name", "type": "string"}, '
          '{"name": "last_name", "type": "string"}, {"name": "email", "type": "string"}]}')
    body = bytes.fromhex("02024102421a61406578616d706c652e636f6d")
    fields = [("twitter", ""), ("id", None), ("email", None), ("first_name", None), ("last_name", None)]
    values, err = avro.decode_record(body, v1, fields)
    assert err is None
    assert values == {"twitter": "", "id": 1, "email": "a@example.com", "first_name": "A", "last_name": "B"}
    _, err = avro.decode_record(body[:-3], v1, fields)
    assert err == "body ends before all fields are read"


def test_single_object_publish_reads_back(spark, sf001):
    from keyedflow.plans import people
    published = people.people_publish(spark, sf001, framing="single_object").filter("accepted")
    payloads = published.select(F.lit("people").alias("topic"), F.lit(0).alias("partition"),
                                F.col("row_id").alias("offset"), F.current_timestamp().alias("ts"), "key", "value")
    reg = people.registry(spark, sf001)
    _, reader = people.subject_schema(reg, people.PEOPLE_SUBJECT)
    decoded = people.decode_people(payloads, reg, reader)
    assert decoded.filter(~F.col("ok")).count() == 0
    rows = {r.row_id: r for r in spark.read.parquet(f"{sf001}/person_rows.parquet").collect()}
    for d in decoded.collect():
        src = rows[d.offset]
        assert (d.first_name, d.last_name, d.email, d.twitter) == (
            src.first_name, src.last_name, src.email, src.twitter or "")
        assert d.id == int(src.id.strip())
