"""A Merkle manifest of a table of documents, with a version of the tree for every edited document.

Every document is a leaf of the tree of its language; every 8 neighbouring nodes have a parent that hashes
them, and the languages' roots have a tree of their own above them. Work is cut into aligned blocks of four
levels, 4,096 leaves at most. One pass up gives every block's root, one pass down hands every block the
siblings of its ancestors.

Versions are persistent: an edit copies the ancestors of its leaf inside the block, then those above it,
and shares all other nodes with the original tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.columns import fold, read_documents
from keyedflow.operators.ordering import range_numbers
from keyedflow.session import checkpoint_root, ship_to_executors

#: Children of a node.
FAN_OUT = 8
#: Levels that one block spans.
BLOCK_LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(fields: Iterable[Column]) -> Column:
    """SHA-256 of the fields, each written as its length in UTF-8 bytes, a colon and its value, or - if null."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def place_leaves(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``place``, a leaf's number in its ``tree`` from 0 in the given order, and ``height``, the tree's levels above it."""
    placed = range_numbers(leaves, ["tree"], order, "place", "__size")
    levels = sum((F.when(F.col("__size") > FAN_OUT ** k, 1).otherwise(0) for k in range(21)), F.lit(0))
    return placed.withColumn("height", levels).drop("__size")


def with_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FAN_OUT ** BLOCK_LEVELS))


def node_levels(nodes: list[str], height: int) -> list[list[str]]:
    """The nodes of an aligned block and ``height`` levels of their ancestors."""
    levels = [nodes]
    for _ in range(height):
        nodes = [digest("".join(nodes[i:i + FAN_OUT])) for i in range(0, len(nodes), FAN_OUT)]
        levels.append(nodes)
    return levels


def _block_root(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place")
    height = int(rows["height"].iloc[0])
    inside = min(height, BLOCK_LEVELS)
    return pd.DataFrame({
        "tree": rows["tree"].iloc[:1], "place": rows["block"].iloc[:1],
        "height": height - inside, "digest": node_levels(list(rows["digest"]), inside)[-1][:1]})


def grow(leaves: DataFrame) -> list[DataFrame]:
    """Nodes at the foot of every layer of blocks (tree, place, height, digest); the last has one node per tree."""
    layers = [leaves]
    height = leaves.agg(F.max("height")).first()[0] or 0
    for _ in range(-(-height // BLOCK_LEVELS)):
        layers.append(
            with_block(layers[-1]).select("tree", "block", "place", "height", "digest").groupBy("tree", "block")
            .applyInPandas(_block_root, "tree string, place long, height int, digest string").checkpoint())
    return layers


def copy_path(leaf: str, siblings: Iterable[tuple[str, str]]) -> list[str]:
    """The copied ancestors of a new leaf up to the new root; ``siblings`` holds what stands left and right of each old one."""
    copies = []
    for left, right in siblings:
        leaf = digest(left + leaf + right)
        copies.append(leaf)
    return copies


def _paths(rows: pd.DataFrame, above: pd.DataFrame) -> Iterator[tuple[int, list[tuple[str, str]]]]:
    """For every node of a block, in the order of ``rows``, what stands beside it and its ancestors up to the root."""
    levels = node_levels(list(rows["digest"]), min(int(rows["height"].iloc[0]), BLOCK_LEVELS))
    upper = list(zip(above["left"].iloc[0], above["right"].iloc[0]))
    shared: dict[tuple[int, int], list[tuple[str, str]]] = {(len(levels) - 1, 0): upper}

    def path(level: int, i: int) -> list[tuple[str, str]]:
        if (level, i) not in shared:
            run = i - i % FAN_OUT
            beside = "".join(levels[level][run:i]), "".join(levels[level][i + 1:run + FAN_OUT])
            parent = path(level + 1, i // FAN_OUT)
            if level == 0:
                return [beside, *parent]
            shared[level, i] = [beside, *parent]
        return shared[level, i]

    return (path(0, i) for i in range(len(rows)))


PATH = "tree string, place long, left array<string>, right array<string>, subroot string, root string"


def _inner_paths(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place")
    paths = list(_paths(rows, above))
    return pd.DataFrame({
        "tree": rows["tree"], "place": rows["place"], "left": [[a for a, _ in p] for p in paths], "right": [[b for _, b in p] for p in paths],
        "subroot": above["subroot"].iloc[0], "root": above["root"].iloc[0]})


def _leaf_proofs(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place")
    proofs, folded = [], []
    for leaf, edited, path in zip(rows["digest"], rows["edited"], _paths(rows, above)):
        proofs.append(digest("".join(a + b for a, b in path)))
        leaf = edited if isinstance(edited, str) else leaf
        folded.append([leaf, *copy_path(leaf, path)][-1])
    return pd.DataFrame({
        "row": rows["row"], "leaf": rows["digest"], "subroot": above["subroot"].iloc[0], "root": above["root"].iloc[0],
        "proof_sha256": proofs, "folded_root": folded})


def _descend(nodes: DataFrame, above: DataFrame, step, schema: str) -> DataFrame:
    """Runs ``step`` on every block of nodes and the path above its root."""
    return (
        with_block(nodes).groupBy("tree", "block")
        .cogroup(above.withColumnRenamed("place", "block").groupBy("tree", "block")).applyInPandas(step, schema))


def merkle_manifest(
    docs: DataFrame, edits: Mapping[str, Column] | None = None, edited: Column | None = None,
    fields: Sequence[str] = FIELDS, tree: str = "lang", key: str = "doc_id",
) -> DataFrame:
    """Per document: leaf, subroot, root, proof_sha256, folded_root and verified.

    ``docs`` has the fields, of any simple type; other columns are ignored. Leaves ascend by ``key`` within
    a value of ``tree`` (null is one), ties by digest; a null key comes first. ``proof_sha256`` hashes the siblings on the way to
    the root. Where ``edited`` is true, ``edits`` maps fields to their changed values: the document's
    version of the tree then has ``folded_root``, elsewhere it is folded from the original leaf. ``verified`` says
    whether that is the root. An empty table gives no rows.
    """
    ship_to_executors(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    changed = leaf_digest((edits or {}).get(f, F.col(f)) for f in fields)
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = place_leaves(docs.select(
        name.alias("tree"), F.col(key).alias("row"), leaf_digest(F.col(f) for f in fields).alias("digest"),
        F.when(F.lit(False) if edited is None else edited, changed).alias("edited")).checkpoint(), ["row", "digest", "edited"])
    layers = grow(leaves)
    subroots = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    tops = grow(place_leaves(subroots, ["of"]))

    no_text = F.array().cast("array<string>")
    above = tops[-1].select(
        "tree", "place", no_text.alias("left"), no_text.alias("right"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(tops[:-1]):
        above = _descend(nodes.select("tree", "place", "height", "digest"), above, _inner_paths, PATH)
    above = above.withColumnRenamed("place", "__place").join(
        tops[0].select("place", "of", "digest"), F.col("place") == F.col("__place")).select(
            F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "left", "right", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(layers[1:-1]):
        above = _descend(nodes, above, _inner_paths, PATH)
    kind = docs.schema[key].dataType.simpleString()
    return _descend(
        leaves, above, _leaf_proofs,
        f"row {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string",
    ).withColumnRenamed("row", key).withColumn("verified", F.col("folded_root") == F.col("root"))


def tamper_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, with every third document's text put in lower case to see that its proof fails."""
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return merkle_manifest(read_documents(spark, data_dir), {"text": small}, fold(F.col("doc_id"), 3) == 0)
