"""Spelling variants against brute force, on texts made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from keyedflow.llm import spelling

SCHEMA = "doc_id long, text string, word string"


def counted(rows):
    words = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            words[run[:h % len(run)] + run[h % len(run) + 1:] if h % 97 == 0 else run] += 1
    return {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + c + b[k:] for a, b in cuts for c in ["", *letters] for k in (0, 1) if k <= len(b)} - {word}


def expected(words):
    letters = sorted(set("".join(words)))
    # The one very long word has no near ones; its edits would fill the memory.
    near = {w: [v for v in edits(w, letters) if v in words] if len(w) < 200 else [] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    out = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None)
    return out


@pytest.mark.parametrize("small_cells", [False, True])
def test_variants_match_brute_force(spark, monkeypatch, small_cells):
    rng = np.random.default_rng(1)
    base = ["".join(rng.choice(list("abcdeéÀ"), rng.integers(4, 11))) for _ in range(700)]
    texts = [" ".join(rng.choice(base, 400)).title() for _ in range(60)] + ["Zebra-zebra zebra's zebras zebras,zebras×zebras" * 4]
    long = "x" * 90
    rows = [(i, t, "w") for i, t in enumerate(texts)] + [
        (None, "nobody nobody nobody", "w"), (900, None, "w"), (901, "", "w"), (902, "日本é ñandú" * 5 + "ÿ", "w"),
        (903, f"{long}a {long}b " * 4 + long + "a", "w"), (904, "y" * 200_000, "w"), (904, "y" * 200_000, "w"), (904, "y" * 200_000, "w")]
    words = spelling.frequent_words(spark.createDataFrame(rows, SCHEMA).repartition(3), spelling.TYPO_SHARE)
    if small_cells:
        monkeypatch.setattr(spelling, "CELL_WORDS", 20)
        monkeypatch.setattr(spelling, "LEAF_WORDS", 4)
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(words).collect()}
    wanted = expected(counted(rows))
    assert len(wanted) > 300 and sum(v[0] is not None for v in wanted.values()) > 5
    assert found == wanted


def test_chains_and_empty_tables(spark):
    words = [("aaaaa", 3), ("aaaab", 6), ("aaabb", 12), ("aabbb", 24), ("abbbb", 48), ("bbbbb", 96), ("bbbbbb", 191), ("ccccc", 5), ("cccc", 5)]
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(spark.createDataFrame(words, "word string, n long")).collect()}
    assert found == expected(dict(words))
    assert found["aaaaa"][:2] == ("aaaab", "bbbbb")
    assert spelling.group_variants(spelling.frequent_words(spark.createDataFrame([], SCHEMA))).collect() == []
