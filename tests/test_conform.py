"""Conforming loosely typed rows to a record schema."""

from __future__ import annotations

from keyedflow.operators.conform import conform_records

SCHEMA = ('{"type": "record", "name": "P", "fields": [{"name": "id", "type": "int"}, '
          '{"name": "name", "type": "string"}, {"name": "nick", "type": ["null", "string"]}, '
          '{"name": "tag", "type": "string", "default": ""}]}')


def test_conform_types_defaults_and_errors(spark):
    # made-up staging rows, including padded, signed, oversized and missing values
    rows = [(1, " 42 ", "Ann", None, None), (2, "+7", "Bo", "b", "x"), (3, "4 2", "C", None, None),
            (4, "99999999999", "D", None, None), (5, None, "E", None, None), (6, "-3", None, None, None),
            (7, "007", " Ed ", "", "")]
    df = spark.createDataFrame(rows, "row_id bigint, id string, name string, nick string, tag string")
    got = {r.row_id: r for r in conform_records(df, SCHEMA, keep=["row_id"]).collect()}
    assert (got[1].id, got[1].name, got[1].nick, got[1].tag, got[1].error) == (42, "Ann", None, "", None)
    assert (got[2].id, got[2].tag) == (7, "x")
    assert got[3].error == "id is not a base-10 integer" and got[3].id is None
    assert got[4].error == "id is outside the int range"
    assert got[5].error == "id is missing"
    assert got[6].error == "name is missing" and got[6].id is None
    assert (got[7].id, got[7].name, got[7].nick, got[7].tag) == (7, " Ed ", "", "")
