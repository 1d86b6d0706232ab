"""Fitting loosely typed rows to a record schema before publishing.

Each field of a flat record schema is taken from the column of the same
name: numbers must be base-10 integers (surrounding white space allowed)
within the field's range, text is kept exactly. A missing or null value
takes the field's default when it has one and is an error otherwise. The
first error of a row is reported in ``error``; typed columns are null for
rejected rows.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.text import strip_white_space

INT_PATTERN = r"^[+-]?[0-9]+$"
_CASTS = {"int": "int", "long": "bigint"}


def _field_type(t) -> tuple[str, bool]:
    """Base type and whether null is allowed (a union with "null")."""
    if isinstance(t, list):
        non_null = [x for x in t if x != "null"]
        return (non_null[0] if non_null else "null"), "null" in t
    if isinstance(t, dict):
        return t.get("type", "string"), False
    return t, False


def conform_records(rows: DataFrame, schema_json: str, keep: list[str] | None = None) -> DataFrame:
    """Typed fields of ``schema_json`` from same-named columns, plus ``error``.

    ``keep`` lists extra input columns to carry along (for example a row id).
    """
    schema = json.loads(schema_json)
    present = set(rows.columns)
    typed: list[Column] = []
    error: Column | None = None
    for f in schema["fields"]:
        name = f["name"]
        base, nullable = _field_type(f["type"])
        raw = F.col(name) if name in present else F.lit(None).cast("string")
        if base in _CASTS:
            text = strip_white_space(raw.cast("string"))
            value = F.when(text.rlike(INT_PATTERN), text.try_cast(_CASTS[base]))
            bad = F.when(raw.isNotNull() & ~text.rlike(INT_PATTERN), F.lit(f"{name} is not a base-10 integer")) \
                .when(raw.isNotNull() & value.isNull(), F.lit(f"{name} is outside the {base} range"))
        else:
            value = raw.cast("string")
            bad = None
        if "default" in f and f["default"] is not None:
            value = F.coalesce(value, F.lit(f["default"]))
            missing = None
        elif nullable:
            missing = None
        else:
            missing = F.when(raw.isNull(), F.lit(f"{name} is missing"))
        for check in (missing, bad):
            if check is not None:
                error = check if error is None else F.coalesce(error, check)
        typed.append(value.alias(name))
    error = error if error is not None else F.lit(None).cast("string")
    out = rows.select(*(keep or []), *typed, error.alias("error"))
    ok = F.col("error").isNull()
    return out.select(*(keep or []), *[F.when(ok, F.col(f["name"])).alias(f["name"]) for f in schema["fields"]],
                      "error")
