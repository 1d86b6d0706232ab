"""Queries without equivalent SQL, checked against plain Python over the same tables."""

from __future__ import annotations

import json
import os
import struct
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from keyedflow.functions.avro import fingerprint_hex
from keyedflow.plans import aggregations, codecs, outbox, people, stateless, windowing
from tests.helpers import bag, norm

SCALES = ["sf0.01", "odd"]


def table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def distinct(rows, ident=("topic", "partition", "offset")):
    seen = {}
    for r in rows:
        seen.setdefault(tuple(r[c] for c in ident), r)
    return list(seen.values())


def utf8(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


@pytest.fixture(params=SCALES)
def data_dir(request, tables_root):
    path = os.path.join(tables_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def stateless_in(data_dir):
    return distinct([r for r in table(data_dir, "topic_records") if r["topic"] == "stateless-in"])


def test_case_mapping_queries(spark, data_dir):
    recs = stateless_in(data_dir)
    def up(s):
        return None if s is None else s.upper()

    def low(s):
        return None if s is None else s.lower()

    flat = [(r["partition"], r["offset"], pos, r["key"], f(r["value"]), r["ts"])
            for r in recs for pos, f in ((0, up), (1, low))]
    assert bag(stateless.flat_map_cases(spark, data_dir).collect()) == bag(flat)
    mapped = [(r["partition"], r["offset"], up(r["key"]), r["value"], r["ts"]) for r in recs]
    assert bag(stateless.map_upper_key(spark, data_dir).collect()) == bag(mapped)
    routed = []
    for r in recs:
        k, v = r["key"], r["value"]
        if k is not None and k.startswith("a"):
            if v is not None and v.startswith("a"):
                routed += [(r["partition"], r["offset"], 0, k.upper(), v.upper(), r["ts"]),
                           (r["partition"], r["offset"], 1, k.upper(), v.lower(), r["ts"])]
        else:
            routed.append((r["partition"], r["offset"], 0, k, v, r["ts"]))
    assert bag(stateless.stateless_routing(spark, data_dir).collect()) == bag(routed)


def test_reverse_values(spark, data_dir):
    recs = distinct(table(data_dir, "numbered_records"))
    want = [(r["partition"], r["offset"], r["ts"], r["key"], None if r["value"] is None else r["value"][::-1])
            for r in recs]
    got = stateless.reverse_values(spark, data_dir).collect()
    assert bag(got) == bag(want)
    assert all((g.value is None) or g.value[::-1] == v for g, v in
               zip(sorted(got, key=lambda r: (r.partition, r.offset)),
                   [r["value"] for r in sorted(recs, key=lambda r: (r["partition"], r["offset"]))]))


def _formats(data_dir):
    return {r["topic"]: r for r in table(data_dir, "topic_formats")}


def test_decode_binary_topic(spark, data_dir):
    fmts = _formats(data_dir)
    want = []
    for r in distinct(table(data_dir, "raw_topic_bytes")):
        f = fmts.get(r["topic"])
        if not f or f["key_format"] != "string" or f["value_format"] not in ("string", "int", "long"):
            continue
        v, vf = r["value"], f["value_format"]
        vi = vl = vs = None
        ok = True
        if v is not None:
            if vf == "int":
                ok = len(v) == 4
                vi = struct.unpack(">i", v)[0] if ok else None
            elif vf == "long":
                ok = len(v) == 8
                vl = struct.unpack(">q", v)[0] if ok else None
            else:
                vs = utf8(v)
        want.append((r["topic"], r["partition"], r["offset"], r["ts"], utf8(r["key"]), vi, vl, vs, ok))
    assert bag(codecs.decode_binary_topic(spark, data_dir).collect()) == bag(want)


def test_encode_binary_topic_round_trip(spark, data_dir):
    fmts = _formats(data_dir)
    want = []
    for r in distinct(table(data_dir, "raw_topic_bytes")):
        if r["topic"] not in codecs.ENCODED_TOPICS:
            continue
        vf, k, v = fmts[r["topic"]]["value_format"], r["key"], r["value"]

        def valid(b):
            try:
                bytes(b).decode("utf-8")
                return True
            except UnicodeDecodeError:
                return False
        if v is not None and vf in ("int", "long") and len(v) != (4 if vf == "int" else 8):
            continue
        if k is not None and not valid(k):
            continue
        if vf == "string" and v is not None and not valid(v):
            continue
        want.append((r["topic"], r["partition"], r["offset"], k, v))
    assert bag(codecs.encode_binary_topic(spark, data_dir).collect()) == bag(want)


def test_decode_windowed_topic(spark, data_dir):
    size = _formats(data_dir)["window-out"]["window_size_ms"]
    want = []
    for r in distinct(table(data_dir, "raw_topic_bytes")):
        if r["topic"] != "window-out":
            continue
        k = r["key"]
        ok = k is not None and len(k) >= 8
        start = struct.unpack(">q", k[-8:])[0] if ok else None
        want.append((r["partition"], r["offset"], r["ts"], utf8(k[:-8]) if ok else None,
                     start, None if start is None else start + size, utf8(r["value"]), ok))
    got = [(g.partition, g.offset, g.ts, g.key, norm(g.window_start), norm(g.window_end), g.value, g.ok)
           for g in codecs.decode_windowed_topic(spark, data_dir).collect()]
    assert bag(got) == bag(want)


def test_encode_windowed_round_trip(spark, data_dir):
    concat = {(r.key, norm(r.window_start)): r.value for r in windowing.windowed_concat(spark, data_dir).collect()}
    enc = windowing.encode_windowed_topic(spark, data_dir).collect()
    assert len(enc) == len(concat)
    for r in enc:
        k = bytes(r.key)
        assert (k[:-8].decode("utf-8"), struct.unpack(">q", k[-8:])[0]) in concat
        assert concat[(k[:-8].decode("utf-8"), struct.unpack(">q", k[-8:])[0])] == bytes(r.value).decode("utf-8")


def test_materialize_latest(spark, data_dir):
    latest = {}
    for r in table(data_dir, "raw_topic_bytes"):
        if r["topic"] != "count-out" or r["key"] is None or (r["value"] is not None and len(r["value"]) != 8):
            continue
        k = utf8(r["key"])
        order = (norm(r["ts"]), r["partition"], r["offset"])
        if k not in latest or order > latest[k][0]:
            latest[k] = (order, r)
    want = [(k, struct.unpack(">q", r["value"])[0], r["ts"], r["partition"], r["offset"])
            for k, (_, r) in latest.items() if r["value"] is not None]
    assert bag(aggregations.materialize_latest(spark, data_dir).collect()) == bag(want)


def test_ordered_fold_by_key(spark, data_dir):
    by_key = defaultdict(list)
    for r in distinct([r for r in table(data_dir, "topic_records") if r["topic"] == "agg-in"]):
        if r["key"] is not None and r["value"] is not None:
            by_key[r["key"]].append((r["partition"], r["offset"], r["value"]))
    want = []
    for k, vals in by_key.items():
        vals.sort()
        changes = sum(1 for a, b in zip(vals, vals[1:]) if a[2] != b[2])
        want.append((k, changes))
    assert bag(aggregations.ordered_fold_by_key(spark, data_dir).collect()) == bag(want)


# ---------------------------------------------------------------------------
# People: an independent Avro reader written for the test


def _read_long(b, i):
    shift = acc = 0
    while True:
        if i >= len(b):
            raise EOFError
        x = b[i]
        i += 1
        acc |= (x & 0x7F) << shift
        shift += 7
        if not x & 0x80:
            return (acc >> 1) ^ -(acc & 1), i


def _decode(body, names):
    out, i = {}, 0
    for n in names:
        if n == "id":
            out[n], i = _read_long(body, i)
        else:
            ln, i = _read_long(body, i)
            if i + ln > len(body):
                raise EOFError
            out[n] = body[i:i + ln].decode("utf-8", "replace")
            i += ln
    return out


def expected_people(data_dir):
    reg = {r["schema_id"]: r for r in table(data_dir, "registry_schemas")}
    by_fp = {fingerprint_hex(r["schema_json"]): sid for sid, r in reg.items()}
    out = []
    for r in distinct(table(data_dir, "person_payloads")):
        v = r["value"]
        base = (r["partition"], r["offset"], r["ts"], r["key"])
        if v is None:
            out.append(base + (True, None, None, None, None, None, None, True))
            continue
        sid = None
        if len(v) >= 5 and v[0] == 0:
            sid, body = struct.unpack(">i", v[1:5])[0], v[5:]
        elif len(v) >= 10 and v[:2] == b"\xc3\x01":
            sid, body = by_fp.get(v[2:10].hex().upper()), v[10:]
        if sid not in reg:
            out.append(base + (False, None, None, None, None, None, None, False))
            continue
        schema = json.loads(reg[sid]["schema_json"])
        if not isinstance(schema, dict):
            out.append(base + (False, None, None, None, None, None, None, False))
            continue
        names = [f["name"] for f in schema["fields"]]
        try:
            d = _decode(body, names)
        except EOFError:
            out.append(base + (False, sid, None, None, None, None, None, False))
            continue
        out.append(base + (True, sid, d["id"], d["first_name"], d["last_name"], d["email"], d.get("twitter", ""),
                           False))
    return out


def test_people_ingest(spark, data_dir):
    want = [w[:11] for w in expected_people(data_dir)]
    got = people.people_ingest(spark, data_dir).collect()
    # schema_id is only reported when the writer schema is known and the body decodes
    assert bag([g[:4] + (g.ok,) + g[6:] for g in got]) == bag([w[:5] + w[6:] for w in want])
    assert {(g.partition, g.offset) for g in got if g.ok and g.schema_id is not None} == \
        {(w[0], w[1]) for w in want if w[4] and w[5] is not None}


def test_people_json_lines(spark, data_dir):
    want = []
    for w in expected_people(data_dir):
        if w[4] and not w[11]:
            obj = {"id": w[6], "first_name": w[7], "last_name": w[8], "email": w[9], "twitter": w[10]}
            want.append((w[0], w[1], json.dumps(obj, ensure_ascii=False, separators=(",", ":"))))
    got = people.people_json_lines(spark, data_dir).collect()
    assert bag(got) == bag(want)
    for g in got:
        assert list(json.loads(g.json)) == ["id", "first_name", "last_name", "email", "twitter"]


def test_people_upsert(spark, data_dir):
    latest = {}
    for w in expected_people(data_dir):
        if w[3] is None or not w[4]:
            continue
        order = (norm(w[2]), w[0], w[1])
        if w[3] not in latest or order > latest[w[3]][0]:
            latest[w[3]] = (order, w)
    want = [(k, w[6], w[7], w[8], w[9], w[10], w[2]) for k, (_, w) in latest.items() if not w[11]]
    assert bag(people.people_upsert(spark, data_dir).collect()) == bag(want)


def test_people_publish(spark, data_dir):
    reg = [r for r in table(data_dir, "registry_schemas") if r["subject"] == "people-value"]
    sid = max(reg, key=lambda r: r["version"])["schema_id"]
    rows = distinct(table(data_dir, "person_rows"), ("row_id",))
    got = {r.row_id: r for r in people.people_publish(spark, data_dir).collect()}
    assert set(got) == {r["row_id"] for r in rows}

    def varint(n):
        z = ((n << 1) ^ (n >> 63)) & (2**64 - 1)
        out = bytearray()
        while True:
            b, z = z & 0x7F, z >> 7
            out.append(b | 0x80 if z else b)
            if not z:
                return bytes(out)

    def s(x):
        b = x.encode("utf-8")
        return varint(len(b)) + b

    for r in rows:
        g = got[r["row_id"]]
        text = r["id"].strip() if r["id"] is not None else None
        digits = text is not None and text.lstrip("+-").isdigit() and text.lstrip("+-").isascii() \
            and text[:1] in "+-0123456789" and text.count("+") + text.count("-") <= 1
        ok = digits and -2**31 <= int(text) < 2**31 and None not in (r["first_name"], r["last_name"], r["email"])
        assert g.accepted == ok, r
        if ok:
            n = int(text)
            body = varint(n) + s(r["first_name"]) + s(r["last_name"]) + s(r["email"]) + s(r["twitter"] or "")
            assert g.key == str(n)
            assert bytes(g.value) == b"\x00" + struct.pack(">i", sid) + body
            assert g.error is None
        else:
            assert g.key is None and g.value is None and g.error


def fmt(x):
    return "null" if x is None else str(x)


def test_outbox_publish(spark, data_dir):
    reqs = {r["request_id"]: r for r in table(data_dir, "outbox")}
    got = {r.request_id: r for r in outbox.outbox_publish(spark, data_dir).collect()}
    assert set(got) == set(reqs)
    partitions = {}
    offsets = defaultdict(list)
    for rid, r in reqs.items():
        g = got[rid]
        size = len(r["value"].encode("utf-8")) if r["value"] is not None else 0
        ok = bool(r["topic"]) and size <= 64000
        assert g.delivered == ok
        if ok:
            assert g.report == f"key={fmt(r['key'])}, value={fmt(r['value'])}" and g.error is None
            if r["key"] is not None:
                assert partitions.setdefault((r["topic"], r["key"]), g.partition) == g.partition
            offsets[(r["topic"], g.partition)].append((rid, g.offset))
        else:
            assert g.report is None and g.error and g.partition is None and g.offset is None
    for seq in offsets.values():
        seq.sort()
        assert [o for _, o in seq] == sorted(o for _, o in seq)
        assert len({o for _, o in seq}) == len(seq)


def test_binary_topic_health(spark, data_dir):
    fmts = _formats(data_dir)
    rows = table(data_dir, "raw_topic_bytes")
    per = defaultdict(lambda: Counter())
    for r in rows:
        per[(r["topic"], r["partition"])]["n_rows"] += 1
    for r in distinct(rows):
        c = per[(r["topic"], r["partition"])]
        c["n_records"] += 1
        c["n_deletions"] += r["value"] is None
        c["n_null_keys"] += r["key"] is None
        if r["key"] is not None:
            try:
                bytes(r["key"]).decode("utf-8")
            except UnicodeDecodeError:
                c["n_invalid_keys"] += 1
        vf = fmts.get(r["topic"], {}).get("value_format")
        if r["value"] is not None and vf in ("int", "long") and len(r["value"]) != (4 if vf == "int" else 8):
            c["n_bad_size"] += 1
    want = [(t, p, c["n_rows"], c["n_records"], c["n_rows"] - c["n_records"], c["n_deletions"], c["n_null_keys"],
             c["n_invalid_keys"], c["n_bad_size"]) for (t, p), c in per.items()]
    assert bag(codecs.binary_topic_health(spark, data_dir).collect()) == bag(want)


def test_outbox_partition_load(spark, data_dir):
    load = outbox.outbox_partition_load(spark, data_dir).collect()
    published = outbox.outbox_publish(spark, data_dir).filter("delivered").collect()
    assert sum(r.n_records for r in load) == len(published)
    for r in load:
        assert r.last_offset - r.first_offset + 1 == r.n_records


def test_upserts_are_idempotent_and_match_the_latest_rows(spark, data_dir, tmp_path):
    table = str(tmp_path / "counts")
    first = bag(aggregations.upsert_latest_counts(spark, data_dir, table).collect())
    assert first == bag(aggregations.materialize_latest(spark, data_dir).collect())
    assert bag(aggregations.upsert_latest_counts(spark, data_dir, table).collect()) == first
    people_table = str(tmp_path / "people")
    got = bag(people.upsert_people(spark, data_dir, people_table).collect())
    assert got == bag(people.people_upsert(spark, data_dir).collect())
    assert bag(people.upsert_people(spark, data_dir, people_table).collect()) == got


def test_user_function_transform(spark, data_dir):
    want = []
    for r in stateless_in(data_dir):
        k, v = r["key"], r["value"]
        if k is None or not any(c in "aeiou" for c in k[1:]):
            continue
        title = None if v is None else v.title()
        want.append((r["partition"], r["offset"], 0, k, title, r["ts"]))
        want.append((r["partition"], r["offset"], 1, k, None if title is None else str(len(title)), r["ts"]))
    assert bag(stateless.user_function_transform(spark, data_dir).collect()) == bag(want)
