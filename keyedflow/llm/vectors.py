"""Near-duplicate vectors by sorted projection passes.

In every pass, vectors are ordered by the concatenated signs of random projections and compared with
their next neighbours in that order; a pair that one pass tears apart stands together in another. The more
vectors there are, the closer a pair's keys must be to stand together, so the passes grow with the table.
The passes' verified pairs form components. Inside a component all pairs are then compared, in
blocks, so that a vector's number of links doesn't depend on the width of the neighbourhood.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.components import connected_components
from keyedflow.session import checkpoint_root, ship_to_executors

MIN_COSINE = 0.9
#: Passes over a small table.
MIN_PASSES = 16
#: Share of pairs at the least cosine that all passes together may tear apart, for evenly spread vectors.
MISSED = 0.01
#: Projections whose signs make one sort key.
BITS = 60
#: Following neighbours that a vector is compared with in a pass.
NEIGHBOURS = 24
#: Vectors of one component that are compared with each other in one task.
BLOCK = 1024
SEED = 23


def _unit(values: Iterable) -> np.ndarray:
    rows = np.array(list(values), dtype=np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def passes_needed(rows: int) -> int:
    """Passes that find all but the share MISSED of the isolated pairs at the least cosine.

    A pass finds a pair whose keys agree in as many leading bits as it takes to tell groups of NEIGHBOURS apart.
    """
    agree = 1 - math.acos(MIN_COSINE) / math.pi
    found = agree ** math.log2(max(rows / NEIGHBOURS, 2))
    return max(MIN_PASSES, math.ceil(math.log(MISSED) / math.log1p(-found)))


def _sort_keys(batches: Iterable[pa.RecordBatch], passes: int) -> Iterator[pa.RecordBatch]:
    """Every vector once per pass with that pass's key."""
    for batch in batches:
        dims = batch.column("dim").to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(pa.array(dims == dim))
            unit = _unit(rows.column("vector").to_pylist())
            for number in range(passes):
                planes = np.random.default_rng([SEED, number, dim]).standard_normal((dim, BITS))
                keys = (unit @ planes > 0) @ (1 << np.arange(BITS, dtype=np.int64)[::-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), number)), rows.column("dim"), pa.array(keys), rows.column("id"), rows.column("vector")],
                    names=["pass", "dim", "key", "id", "vector"])


def _neighbour_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connects sorted vectors with similar ones among their next neighbours; a link leads to the first of its chain."""
    last: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        places = np.stack([batch.column("pass").to_numpy(), batch.column("dim").to_numpy()])
        for place in np.unique(places, axis=1).T:
            rows = batch.filter(pa.array((places == place[:, None]).all(axis=0)))
            ids, unit = rows.column("id").to_numpy(), _unit(rows.column("vector").to_pylist())
            if tuple(place) in last:
                ids, unit = (np.concatenate(x) for x in zip(last[tuple(place)], (ids, unit)))
            last = {tuple(place): (ids[-NEIGHBOURS:], unit[-NEIGHBOURS:])}
            near = [np.flatnonzero(np.einsum("ij,ij->i", unit[:-k], unit[k:]) >= MIN_COSINE) for k in range(1, min(NEIGHBOURS, len(ids) - 1) + 1)]
            left = np.concatenate([np.zeros(0, np.int64), *near])
            right = np.concatenate([np.zeros(0, np.int64), *(x + k for k, x in enumerate(near, 1))])
            root, before = np.arange(len(ids)), None
            while before is None or (root != before).any():
                before = root.copy()
                least = np.minimum(root[left], root[right])
                np.minimum.at(root, left, least)
                np.minimum.at(root, right, least)
                root = root[root]
            moved = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], names=["a", "b"])


def _block_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of vectors between two blocks of a component, or within one."""
    lo, hi = rows[rows["block"] == rows["lo"].iloc[0]], rows[rows["block"] == rows["hi"].iloc[0]]
    similar = _unit(lo["vector"]) @ _unit(hi["vector"]).T >= MIN_COSINE
    if rows["lo"].iloc[0] == rows["hi"].iloc[0]:
        np.fill_diagonal(similar, False)
        return pd.DataFrame({"id": lo["id"], "links": similar @ hi["copies"].to_numpy()})
    return pd.DataFrame({
        "id": np.concatenate([lo["id"], hi["id"]]),
        "links": np.concatenate([similar @ hi["copies"].to_numpy(), similar.T @ lo["copies"].to_numpy()])})


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """Per vector ``n_links``, the others within the cosine, ``component_id`` and ``kept``.

    ``vectors`` has vec_id (unique) and embedding; other columns are ignored. ``component_id`` is the smallest id
    that links lead to; a vector is kept if that is its own. Vectors that are null, empty or zero, or that hold
    null or non-finite values, link with nothing, nor do vectors of different lengths.
    """
    ship_to_executors(vectors.sparkSession)
    checkpoint_root(vectors.sparkSession)
    usable = (
        (F.size("embedding") > 0) & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select(
        "vec_id", F.when(usable, F.col("embedding")).alias("vector"),
        F.xxhash64("embedding").alias("h0"), F.xxhash64(F.lit(SEED), "embedding").alias("h1"))
    copies = rows.where("vector is not null").groupBy("h0", "h1").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    first = copies.join(rows.select(F.col("vec_id").alias("id"), "vector"), "id").select(
        "id", F.size("vector").cast("long").alias("dim"), "vector", "copies", (F.col("h0") + 0).alias("h0"), (F.col("h1") + 0).alias("h1")).checkpoint()

    passes = passes_needed(first.count())
    kind = first.schema["vector"].dataType.simpleString()
    links = (
        first.select("id", "dim", "vector").mapInArrow(lambda batches: _sort_keys(batches, passes), f"pass long, dim long, key long, id long, vector {kind}")
        .repartitionByRange("pass", "dim", "key", "id").sortWithinPartitions("pass", "dim", "key", "id")
        .mapInArrow(_neighbour_links, "a long, b long"))
    members = connected_components(links).withColumnRenamed("node", "id").checkpoint()

    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).select((F.col("component") + 0).alias("__c"), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    counted = (
        members.join(sizes, F.col("component") == F.col("__c")).join(first, "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .select("component", "id", "vector", "copies", "block", other)
        .select("component", "id", "vector", "copies", "block", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"))
        .groupBy("component", "lo", "hi").applyInPandas(_block_links, "id long, links long")
        .groupBy("id").agg(F.sum("links").alias("links")))
    labels = first.select("id", "copies", "h0", "h1").join(members, "id", "left").join(counted, "id", "left").select(
        F.col("h0").alias("__h0"), F.col("h1").alias("__h1"), F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.drop("vector").join(labels, (F.col("h0") == F.col("__h0")) & (F.col("h1") == F.col("__h1")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its links and its component of near duplicates."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
