"""Edge cases of line parsing, JSON quoting and schema-checked topic reads."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyedflow.functions.text import json_object, json_string, utf16_length
from keyedflow.sources.console import parse_keyed_lines
from keyedflow.sources.topics import STRING_TOPIC_SCHEMA, read_table


def test_keyed_lines_split_at_the_first_colon(spark):
    lines = ["k:v:w", "  k : v  ", "abc\r", "abc\r\r", "a:b\r\n", "", "nocolon", ":", "k:", ":v"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "n int, line string")
    got = {r.n: (r.accepted, r.key, r.value) for r in parse_keyed_lines(df).collect()}
    assert got[0] == (True, "k", "v:w")
    assert got[1] == (True, "  k ", " v  ")
    assert got[2] == (False, None, None)
    assert got[3] == (False, None, None)
    assert got[4] == (True, "a", "b\r\n")
    assert got[5] == (False, None, None)
    assert got[6] == (False, None, None)
    assert got[7] == (True, "", "")
    assert got[8] == (True, "k", "")
    assert got[9] == (True, "", "v")


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(st.text(alphabet=st.characters(blacklist_categories=["Cs"]), max_size=12), min_size=1,
                      max_size=15))
def test_json_quoting_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, s string")
    rows = df.select("id", "s", json_string("s").alias("q"),
                     json_object([("id", df["id"], "number"), ("s", df["s"], "string")]).alias("o")).collect()
    for r in rows:
        assert r.q == json.dumps(r.s, ensure_ascii=False)
        assert json.loads(r.o) == {"id": r.id, "s": r.s}
        assert r.o == json.dumps({"id": r.id, "s": r.s}, ensure_ascii=False, separators=(",", ":"))


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([("abc",), ("x😀",), ("",), ("ß",), (None,)], "s string")
    assert [r[0] for r in df.select(utf16_length("s")).collect()] == [3, 3, 0, 1, None]


def test_reading_with_a_declared_schema_rejects_other_types(spark, tmp_path):
    path = str(tmp_path / "topic_records.parquet")
    spark.createDataFrame([("t", "zero", 1, None, "k", "v")],
                          "topic string, partition string, offset bigint, ts timestamp, key string, value string") \
        .write.parquet(path)
    with pytest.raises(Exception):
        read_table(spark, str(tmp_path), "topic_records", STRING_TOPIC_SCHEMA).collect()


def test_kafka_encoding_layout_and_missing_connector(spark):
    from keyedflow.sources.kafka import kafka_records, to_kafka
    df = spark.createDataFrame([("t", 1, "v"), ("t", None, None)], "topic string, key int, value string")
    enc = to_kafka(df, key_format="int").collect()
    assert [bytes(r.key).hex() if r.key is not None else None for r in enc] == ["00000001", None]
    assert [bytes(r.value) if r.value is not None else None for r in enc] == [b"v", None]
    # the connector is not installed in this environment, so loading must fail loudly
    with pytest.raises(Exception, match="(?i)kafka"):
        kafka_records(spark, "localhost:9092", ["t"], stream=False).collect()


def test_avro_files_read_old_writers_with_the_new_schema(spark, sf001, tmp_path):
    from keyedflow.plans.people import PEOPLE_SUBJECT, registry
    from keyedflow.sources.avro_files import read_avro_files, write_avro_files
    reg = {r.version: r.schema_json for r in registry(spark, sf001).filter(f"subject = '{PEOPLE_SUBJECT}'").collect()}
    # made-up people, written with the old schema
    old = spark.createDataFrame([(1, "Ann", "Lee", "ann@example.com"), (2, "Bo", "Ng", "bo@example.com")],
                                "id int, first_name string, last_name string, email string")
    write_avro_files(old, str(tmp_path / "people"), reg[1])
    got = read_avro_files(spark, str(tmp_path / "people"), reg[max(reg)]).orderBy("id").collect()
    assert [(r.id, r.first_name, r.twitter) for r in got] == [(1, "Ann", ""), (2, "Bo", "")]


def test_strip_white_space_handles_unicode_spaces(spark):
    from keyedflow.functions.text import derived_key, strip_white_space
    df = spark.createDataFrame([(" a ",), (" B\t",), ("　c ",), ("x y",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_white_space("s")).collect()] == ["a", "B", "c", "x y", None]
    assert [r[0] for r in df.select(derived_key("s")).collect()] == ["a", "b", "c", "x y", None]
