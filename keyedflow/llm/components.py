"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.session import checkpoint_root


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges (node, other) with the smallest ``other`` of their node.

    The smallest values come back over an exchange of their own, so that the join can
    split a node with very many edges over several tasks.
    """
    least = edges.groupBy("node").agg(F.min("other").alias("least")).select((F.col("node") + 0).alias("__node"), "least")
    return edges.join(least, F.col("node") == F.col("__node")).drop("__node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node that it is connected with.

    Links count in both directions; repeated links, links of a node with itself and links with a null
    change nothing, and nodes that have only such links are left out. In every round, nodes first hand
    their larger neighbours to the smallest one, then their smaller ones; the number of rounds grows with the
    logarithm of a component's size.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct().checkpoint())
    while True:
        both = edges.union(edges.select("other", "node"))
        large = (
            _with_least(both).where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())
        small = _with_least(large)
        after = (
            small.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(small.select("node", F.col("least").alias("other")))
            .where("node != other").distinct().checkpoint())
        state = [F.count("*"), F.expr("bit_xor(xxhash64(node, other))")]
        if after.agg(*state).first() == edges.agg(*state).first():
            break
        edges = after
    return after.select("node", F.col("other").alias("component")).union(
        after.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
