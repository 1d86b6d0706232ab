"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from keyedflow.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string"


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes):
    """The root of a list of nodes, and every node's siblings on the way there."""
    paths, levels = [[] for _ in nodes], [nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = i - i % 8
            paths[k].append((nodes[run:i], nodes[i + 1:run + 8]))
        nodes = [h("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], paths


def expected(rows, edit):
    trees = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        trees[row[2]].append(row)
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    grown = {lang: climb([leaf(r) for r in trees[lang]]) for lang in names}
    root, tops = climb([grown[lang][0] for lang in names])
    out = {}
    for lang, top in zip(names, tops):
        subroot, paths = grown[lang]
        for row, path in zip(trees[lang], paths):
            path = path + top
            folded = leaf(edit(row))
            for left, right in path:
                folded = h("".join([*left, folded, *right]))
            proof = h("".join(x for left, right in path for x in left + right))
            out[row[0]] = (leaf(row), subroot, root, proof, folded, folded == root)
    return out


def check(spark, rows):
    found = merkle.merkle_manifest(
        spark.createDataFrame(rows, SCHEMA).repartition(5), {"text": F.lower("text")}, F.col("doc_id") % 3 == 0).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(
        rows, lambda r: (*r[:4], r[4].lower() if r[4] and r[0] % 3 == 0 else r[4]))
    assert len(found) == len(rows)


def test_manifest_matches_plain_tree(spark):
    odd = [(-3, None, None, None, None, "x"), (0, "", "", 0, "", "x"), (1, "s", "fr", 2, "É:1", None), (2, None, "fr", 3, "A" * 300_000, "x")]
    check(spark, odd + [(10 + i, "s", "de" if i % 20 == 0 else "en", i, f"Text {i}", "x") for i in range(4700)])


def test_few_leaves_and_many_trees(spark):
    check(spark, [(7, "s", "en", 1, "Alone", "x")])
    check(spark, [(i, "s", "en", 1, "b", "x") for i in range(9)])
    check(spark, [(i, "s", f"l{i}", 1, "B", "x") for i in range(70)])
    assert merkle.merkle_manifest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_rows_have_equal_leaves(spark):
    rows = [(None, "s", "en", 1, "b", "x")] * 3 + [(4, "s", "en", 1, "b", "x")] * 10
    found = merkle.merkle_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 13 and all(r.verified for r in found) and len({r.leaf for r in found}) == 2
