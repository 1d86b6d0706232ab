"""Secret spans against plain regular expressions, and texts that are hard to scan. All credentials are made up for the tests."""

from __future__ import annotations

import re
import time
from collections import Counter
from math import log2
from random import Random

import pytest
from pyspark.sql import functions as F

from keyedflow.llm import secrets

SCHEMA = "doc_id long, text string, secret_spans_note string"
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def scan(spark, texts):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: [tuple(s) for s in r.secret_spans] for r in secrets.with_secret_spans(rows).collect()}
    safe = {r.doc_id: r.text for r in secrets.redact_secrets(rows).collect()}
    return found, safe


def hidden(text, spans):
    out, end = [], 0
    for start, _, stop in spans:
        if start >= end:
            out += [text[end:start], "[SECRET]"]
        end = max(end, stop)
    return "".join(out) + text[end:]


def test_base_spans_match_brute_force(spark):
    rng = Random(4)
    parts = ["token=", "API_KEY: '", "secret", "passwd :", "AKIA", "é", " ", "\n", "0123456789abcdef", "deadbeef", "ABCDEFGHIJKLMN", "x" * 9,
             "abc.def/gh+1", "Zq8rT2vLx9Bn4Kd7Wm3P", "😀", "="]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(400)]
    found, safe = scan(spark, texts)
    for i, text in enumerate(texts):
        assert [s for s in found[i] if s[1] < 3] == base_spans(text)
        assert found[i] == sorted(found[i]) and safe[i] == hidden(text, found[i])


def test_window_entropy(spark):
    rng = Random(6)
    texts = ["".join(rng.choices("abcdef0123", k=rng.randrange(0, 70))) for _ in range(50)] + ["éa" * 15, "a" * 40]

    def entropy(part):
        return -sum(n / 20 * log2(n / 20) for n in Counter(c if c in "abcdef012" else "?" for c in part).values())

    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", secrets.window_entropy(F.col("t"), "abcdef012").alias("e")).collect()
    for r in rows:
        assert r.e == pytest.approx(max((entropy(r.t[i:i + 20]) for i in range(len(r.t) - 19)), default=0), abs=1e-9)


def test_long_texts_are_scanned_in_seconds(spark):
    rng = Random(5)
    keys = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=24)) for _ in range(2_000)]
    texts = ["ab1/" * 250_000, " ".join(f"{k} token={k}" for k in keys) + " token=aaaaaaaaaaaa" * 20_000, "a1" * 20 + "b" * 1_000_000]
    start = time.monotonic()
    found, safe = scan(spark, texts)
    assert time.monotonic() - start < 100
    assert found[0] == [] and safe[0] == texts[0]
    assert [s for s in found[1] if s[1] < 3] == base_spans(texts[1]) and len(found[1]) > 23_000
    assert safe[1] == hidden(texts[1], found[1])


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert secrets.with_secret_spans(none).collect() == secrets.redact_secrets(none).collect() == []
    assert none.select(secrets.span_text(F.array().cast(f"array<{secrets.SPAN}>"))).collect() == []
