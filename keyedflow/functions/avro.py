"""Avro records on topics: framing, binary encoding and schema resolution.

A topic value is framed either with byte 0 and a 4-byte big-endian schema
id (the registry framing), or with bytes C3 01 and the 8-byte little-endian
CRC-64-AVRO fingerprint of the schema's parsing canonical form (the single
object framing). The Avro binary body follows.

Encoding flat records is plain byte arithmetic and runs as Spark column
expressions: ints and longs are zig-zag varints, strings a zig-zag varint
byte length followed by UTF-8 bytes. Decoding is sequential (each field's
position depends on the previous field's length), so it runs as a small
Arrow-batched pandas UDF that reads one body against its writer schema and
projects it onto the reader schema by field name, filling defaults.
"""

from __future__ import annotations

import json
import struct
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keyedflow.functions.util import as_col

REGISTRY_MAGIC = b"\x00"
SINGLE_OBJECT_MAGIC = b"\xc3\x01"
PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")
_MAX_VARINT_BYTES = 10


# ---------------------------------------------------------------------------
# Encoding as column expressions


def zigzag(n) -> Column:
    """Zig-zag mapping of a signed long to an unsigned one."""
    v = as_col(n).cast("bigint")
    return F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))


def varint_bytes(z) -> Column:
    """Base-128 varint (little-endian groups, high bit = more) of a non-negative long."""
    v = as_col(z).cast("bigint")
    # v shifted right by 0, 7, 14, ... bits; the non-zero ones are the 7-bit
    # groups to write, and all groups but the last carry the continuation bit.
    shifted = F.transform(F.sequence(F.lit(0), F.lit(_MAX_VARINT_BYTES - 1)),
                          lambda i: F.call_function("shiftrightunsigned", v, i * 7))
    n_groups = F.greatest(F.lit(1), F.size(F.filter(shifted, lambda x: x != 0)))
    low7 = F.lit(0x7F)
    hex_bytes = F.transform(
        F.slice(shifted, F.lit(1), n_groups),
        lambda x, i: F.lpad(F.hex(F.when(i < n_groups - 1, x.bitwiseAND(low7).bitwiseOR(F.lit(0x80)))
                                  .otherwise(x.bitwiseAND(low7))), 2, "0"))
    return F.unhex(F.array_join(hex_bytes, ""))


def avro_int(n) -> Column:
    """Avro binary int or long."""
    return varint_bytes(zigzag(n))


def avro_string(s) -> Column:
    """Avro binary string: zig-zag byte length, then UTF-8 bytes."""
    b = F.encode(as_col(s), "UTF-8")
    return F.concat(avro_int(F.octet_length(b)), b)


def registry_frame(schema_id, body) -> Column:
    """Byte 0, the 4-byte big-endian schema id, then the body."""
    sid = F.unhex(F.lpad(F.hex(as_col(schema_id).cast("int")), 8, "0"))
    return F.concat(F.unhex(F.lit("00")), sid, as_col(body))


def single_object_frame(fingerprint_hex, body) -> Column:
    """Bytes C3 01, the 8 fingerprint bytes (given as hex), then the body."""
    return F.concat(F.unhex(F.lit("C301")), F.unhex(as_col(fingerprint_hex)), as_col(body))


# ---------------------------------------------------------------------------
# Framing


def frame_kind(value) -> Column:
    """'registry', 'single_object', or null for an unknown or short frame."""
    v = as_col(value)
    n = F.octet_length(v)
    return (F.when((v.substr(1, 1) == F.unhex(F.lit("00"))) & (n >= 5), F.lit("registry"))
            .when((v.substr(1, 2) == F.unhex(F.lit("C301"))) & (n >= 10), F.lit("single_object")))


def frame_schema_id(value) -> Column:
    """Schema id of a registry-framed value."""
    v = as_col(value)
    raw = F.conv(F.hex(v.substr(2, 4)), 16, 10).cast("bigint")
    return F.when(raw >= 2**31, raw - F.lit(2**32)).otherwise(raw).cast("int")


def frame_fingerprint(value) -> Column:
    """Hex of the 8 fingerprint bytes of a single-object-framed value."""
    return F.hex(as_col(value).substr(3, 8))


def frame_body(value) -> Column:
    """The Avro body after either framing."""
    v = as_col(value)
    kind = frame_kind(v)
    n = F.octet_length(v)
    return (F.when(kind == "registry", v.substr(F.lit(6), n))
            .when(kind == "single_object", v.substr(F.lit(11), n)))


# ---------------------------------------------------------------------------
# Schemas: parsing canonical form and CRC-64-AVRO fingerprint (Avro spec)

# Seed of the CRC-64-AVRO fingerprint, from the Avro specification.
CRC64_EMPTY = 0xC15D213AA4D7A795


@lru_cache(maxsize=1)
def _crc64_table() -> tuple[int, ...]:
    table = []
    for i in range(256):
        fp = i
        for _ in range(8):
            fp = (fp >> 1) ^ (CRC64_EMPTY & -(fp & 1))
        table.append(fp)
    return tuple(table)


def crc64_avro(data: bytes) -> int:
    """CRC-64-AVRO (Rabin) fingerprint of bytes."""
    table = _crc64_table()
    fp = CRC64_EMPTY
    for b in data:
        fp = (fp >> 8) ^ table[(fp ^ b) & 0xFF]
    return fp


def canonical_form(schema) -> str:
    """Parsing canonical form of a parsed schema (names resolved, extras dropped)."""
    def full_name(name: str, space: str | None) -> str:
        return name if "." in name or not space else f"{space}.{name}"

    def canon(s, space):
        if isinstance(s, str):
            return json.dumps(s if s in PRIMITIVES else full_name(s, space))
        if isinstance(s, list):
            return "[" + ",".join(canon(x, space) for x in s) + "]"
        t = s["type"]
        if t in ("record", "error", "enum", "fixed"):
            name = full_name(s["name"], s.get("namespace", space))
            inner = name.rsplit(".", 1)[0] if "." in name else None
            parts = ['"name":' + json.dumps(name), '"type":' + json.dumps("record" if t == "error" else t)]
            if t in ("record", "error"):
                fields = ",".join('{"name":%s,"type":%s}' % (json.dumps(f["name"]), canon(f["type"], inner))
                                  for f in s["fields"])
                parts.append('"fields":[' + fields + "]")
            elif t == "enum":
                parts.append('"symbols":' + json.dumps(s["symbols"], separators=(",", ":")))
            else:
                parts.append('"size":' + str(int(s["size"])))
            return "{" + ",".join(parts) + "}"
        if t == "array":
            return '{"type":"array","items":' + canon(s["items"], space) + "}"
        if t == "map":
            return '{"type":"map","values":' + canon(s["values"], space) + "}"
        return canon(t, space)

    return canon(schema, None)


def fingerprint_hex(schema_json: str) -> str:
    """Hex of the 8 little-endian fingerprint bytes, as they appear on the wire."""
    fp = crc64_avro(canonical_form(json.loads(schema_json)).encode("utf-8"))
    return fp.to_bytes(8, "little").hex().upper()


@F.pandas_udf(StringType())
def schema_fingerprint(schema_json: pd.Series) -> pd.Series:
    """Fingerprint hex of each schema text (null for a null)."""
    return schema_json.map(lambda s: None if s is None else fingerprint_hex(s))


# ---------------------------------------------------------------------------
# Decoding


class _Truncated(Exception):
    pass


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    while True:
        if pos >= len(buf):
            raise _Truncated()
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise ValueError("varint too long")
    return (acc >> 1) ^ -(acc & 1), pos


def _read_value(t, buf: bytes, pos: int):
    if isinstance(t, dict) and t.get("type") in PRIMITIVES:
        t = t["type"]
    if isinstance(t, list):
        idx, pos = _read_long(buf, pos)
        if not 0 <= idx < len(t):
            raise ValueError("union branch out of range")
        return _read_value(t[idx], buf, pos)
    if t == "null":
        return None, pos
    if t == "boolean":
        if pos >= len(buf):
            raise _Truncated()
        return buf[pos] != 0, pos + 1
    if t in ("int", "long"):
        n, pos = _read_long(buf, pos)
        if not -1 << (31 if t == "int" else 63) <= n < 1 << (31 if t == "int" else 63):
            raise ValueError(f"{t} out of range")
        return n, pos
    if t in ("float", "double"):
        size = 4 if t == "float" else 8
        if pos + size > len(buf):
            raise _Truncated()
        return struct.unpack("<f" if size == 4 else "<d", buf[pos:pos + size])[0], pos + size
    if t in ("string", "bytes"):
        n, pos = _read_long(buf, pos)
        if n < 0:
            raise ValueError("negative length")
        if pos + n > len(buf):
            raise _Truncated()
        raw = buf[pos:pos + n]
        return (raw.decode("utf-8", "replace") if t == "string" else raw), pos + n
    raise ValueError(f"unsupported field type {t!r}")


@lru_cache(maxsize=256)
def _writer_fields(schema_json: str):
    s = json.loads(schema_json)
    if not isinstance(s, dict) or s.get("type") != "record":
        return None
    return tuple((f["name"], json.dumps(f["type"])) for f in s["fields"])


def decode_record(body: bytes, writer_json: str,
                  reader_fields: list[tuple[str, object]]) -> tuple[dict | None, str | None]:
    """Decodes a flat record body and reads it with the reader's fields.

    ``reader_fields`` lists ``(name, default)``; a reader field missing from
    the writer takes its default. Returns ``(values, None)`` or
    ``(None, error)``. Bytes after the last field are ignored.
    """
    fields = _writer_fields(writer_json)
    if fields is None:
        return None, "writer schema is not a record"
    values = {}
    pos = 0
    try:
        for name, type_json in fields:
            values[name], pos = _read_value(json.loads(type_json), body, pos)
    except _Truncated:
        return None, "body ends before all fields are read"
    except ValueError as e:
        return None, str(e)
    out = {}
    for name, default in reader_fields:
        if name in values:
            out[name] = values[name]
        elif default is not _NO_DEFAULT:
            out[name] = default
        else:
            return None, f"writer lacks field {name!r} and the reader has no default"
    return out, None


_NO_DEFAULT = object()


def reader_fields(reader_json: str) -> list[tuple[str, object, str]]:
    """``(name, default, type)`` of each field of a flat reader schema."""
    s = json.loads(reader_json)
    return [(f["name"], f.get("default", _NO_DEFAULT), f["type"] if isinstance(f["type"], str) else "string")
            for f in s["fields"]]


_SPARK_TYPES = {"int": "int", "long": "bigint", "string": "string", "boolean": "boolean",
                "float": "float", "double": "double", "bytes": "binary"}


def decoder_udf(reader_json: str):
    """A pandas UDF ``(body, writer_json) -> struct`` for the given reader schema.

    The struct holds every reader field plus ``error`` (null when decoded).
    """
    fields = reader_fields(reader_json)
    spec = [(n, d) for n, d, _ in fields]
    ddl = ", ".join(f"`{n}` {_SPARK_TYPES.get(t, 'string')}" for n, _, t in fields) + ", error string"
    names = [n for n, _, _ in fields]

    @F.pandas_udf(ddl)
    def decode(bodies: pd.Series, writers: pd.Series) -> pd.DataFrame:
        rows = []
        for body, writer in zip(bodies, writers):
            if body is None or writer is None:
                rows.append({**{n: None for n in names}, "error": "no body or writer schema"})
                continue
            vals, err = decode_record(bytes(body), writer, spec)
            rows.append({**(vals or {n: None for n in names}), "error": err})
        out = pd.DataFrame(rows, columns=[*names, "error"])
        for n, _, t in fields:
            if t in ("int", "long"):
                out[n] = out[n].astype("Int64")
        return out

    return decode
