"""Nearest vectors by inner product, found with randomly rotated one-bit codes.

Every vector is stored as its distance from a common centre, the signs of its rotated direction and a few
correction scalars. The signs, compared with a query rounded to four bits per dimension, estimate the inner
product, and the scalars bound the estimate's error. Only vectors whose upper bound reaches the best
exact results so far are compared in full.

The index is a table, which can be written and searched again. A search keeps one block of the index in
a task's memory and streams the queries past it; every vector is looked at, and no block's size grows with the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.session import checkpoint_root, ship_to_executors

#: Bits of a code at least; short vectors are padded, which makes their estimates closer.
MIN_BITS = 128
#: Bits that a query's coordinates are rounded to.
QUERY_BITS = 4
#: Standard deviations of an estimate that its error bound spans.
BOUND = 2.5
#: Vectors whose mean is taken as the centre. Any centre gives right results; a near one gives closer estimates.
CENTRE_ROWS = 10_000
#: Vectors of the index, and queries, that one task handles at most (in expectation).
BLOCK_ROWS, SLICE_QUERIES = 1 << 18, 1 << 20
#: Vectors that are worth a task of their own.
LEAST_ROWS = 1 << 12
#: Estimates held in memory at once.
ESTIMATES = 1 << 21
SEED = 29


def usable(vector: str = "embedding"):
    """Whether a vector takes part: not null, empty or zero, and all components finite."""
    v = F.col(vector)
    return (F.size(v) > 0) & F.exists(v, lambda x: x != 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def code_bits(dim: int) -> int:
    return max(MIN_BITS, -(-dim // 64) * 64)


@lru_cache(maxsize=4)
def rotation(dim: int) -> np.ndarray:
    """The first ``dim`` rows of a random orthogonal matrix: rotates vectors padded with zeros."""
    bits = code_bits(dim)
    q, r = np.linalg.qr(np.random.default_rng([SEED, dim]).standard_normal((bits, bits)))
    return (q * np.sign(np.diag(r)))[:dim]


def encode(vectors: np.ndarray, centre: np.ndarray) -> dict[str, np.ndarray]:
    """Packed signs and scalars of vectors.

    ``scale`` turns the sum of signed query coordinates into an inner product, ``error`` is an estimate's standard
    deviation for a query of length 1 from the centre, and ``base`` is the exact product of the offset with the centre.
    """
    offsets = vectors - centre
    length = np.linalg.norm(offsets, axis=1)
    turned = offsets @ rotation(vectors.shape[1])
    bits = turned.shape[1]
    # The cosine of the direction with its signs; a vector at the centre has no direction and needs none.
    agree = np.abs(turned).sum(axis=1) / np.where(length > 0, length, 1) / math.sqrt(bits)
    agree = np.where(length > 0, agree, 1)
    return {
        "code": np.packbits(turned > 0, axis=1),
        "scale": length / agree / math.sqrt(bits),
        "error": length * np.sqrt(np.maximum(1 - agree**2, 0)) / agree / math.sqrt(bits - 1),
        "base": offsets @ centre}


def estimates(codes: np.ndarray, index: dict[str, np.ndarray], queries: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each query and indexed vector, the estimated inner product and the bound of its error.

    ``codes`` are the packed signs as 64-bit words. Queries are rounded at random to QUERY_BITS bits per coordinate; a plane of
    bits and a code have as many common ones as coordinates that count for that plane.
    """
    offsets = queries - centre
    turned = offsets @ rotation(queries.shape[1])
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum(turned.max(axis=1, keepdims=True) - low, 1e-300) / (2**QUERY_BITS - 1)
    noise = np.random.default_rng(SEED).random(turned.shape[1])
    levels = np.minimum(np.floor((turned - low) / step + noise), 2**QUERY_BITS - 1).astype(np.uint8)
    common = np.zeros((len(queries), len(codes)), dtype=np.int32)
    for bit in range(QUERY_BITS):
        planes = np.packbits((levels >> bit) & 1, axis=1).view(np.uint64)
        for word in range(codes.shape[1]):
            common += np.bitwise_count(planes[:, word, None] & codes[None, :, word]).astype(np.int32) << bit
    # With ones for positive signs and -1 else: sum of sign * coordinate = 2 * (coordinates under ones) - all coordinates.
    under = low * np.bitwise_count(codes).sum(axis=1)[None, :] + step * common
    everything = low * turned.shape[1] + step * levels.sum(axis=1, keepdims=True)
    # The inner product of two vectors from those of their offsets from the centre.
    known = index["base"][None, :] + (queries @ centre)[:, None]
    rounding = step / 2 * math.sqrt(turned.shape[1])
    bound = BOUND * (np.linalg.norm(offsets, axis=1)[:, None] * index["error"][None, :] + rounding * index["scale"][None, :])
    return known + (2 * under - everything) * index["scale"][None, :], bound


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _add_codes(batches: Iterable[pa.RecordBatch], centres: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch.column("dim").to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(pa.array(dims == dim))
            parts = encode(_matrix(rows.column("embedding")), centres.get(int(dim), np.zeros(dim)))
            codes = pa.array([c.tobytes() for c in parts.pop("code")], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, codes, *(pa.array(parts[n]) for n in ("scale", "error", "base"))],
                names=[*rows.schema.names, "code", "scale", "error", "base"])


def find_centres(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The mean of up to CENTRE_ROWS vectors for the most frequent lengths among them."""
    sample = vectors.where(usable()).select("embedding").limit(CENTRE_ROWS).toPandas()["embedding"]
    dims = sample.map(len)
    return {int(d): np.stack(sample[dims == d]).astype(np.float64).mean(axis=0) for d in dims.value_counts().index[:16]}


def one_per_id(vectors: DataFrame) -> DataFrame:
    """The usable vectors as (vec_id, dim, embedding); of rows that repeat an id, the smallest vector."""
    return (
        vectors.where(F.col("vec_id").isNotNull() & usable())
        .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
        .select("vec_id", F.size("embedding").alias("dim"), "embedding"))


def build_index(vectors: DataFrame) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """The index of all usable vectors, and the centres that its codes refer to.

    ``vectors`` has vec_id and embedding; other columns are ignored. Rows without an id are left out.
    """
    ship_to_executors(vectors.sparkSession)
    centres = find_centres(vectors)
    kind = vectors.schema["embedding"].dataType.simpleString()
    index = one_per_id(vectors).mapInArrow(
        lambda batches: _add_codes(batches, centres),
        f"vec_id long, dim int, embedding {kind}, code binary, scale double, error double, base double")
    return index, centres


class _Block:
    """The part of the index that a task holds: vectors of one length."""

    def __init__(self, rows: pa.Table, centre: np.ndarray | None):
        self.ids, self.vectors = rows.column("vec_id").to_numpy(), _matrix(rows.column("embedding"))
        self.centre = np.zeros(self.vectors.shape[1]) if centre is None else centre
        self.codes = np.frombuffer(b"".join(rows.column("code").to_pylist()), dtype=np.uint64).reshape(len(self.ids), -1)
        self.scalars = {n: rows.column(n).to_numpy() for n in ("scale", "error", "base")}
        self.longest = math.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors).max())

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
        """The best k of the block for each query, by exact inner product."""
        found = []
        step = max(1, ESTIMATES // len(self.ids))
        for start in range(0, len(queries), step):
            asked, part = query_ids[start:start + step], queries[start:start + step]
            close, bound = estimates(self.codes, self.scalars, part, self.centre)
            close[asked[:, None] == self.ids[None, :]] = -np.inf
            for query_id, query, estimate, reach in zip(asked, part, close, close + bound):
                best, scores = self._rerank(query, estimate, reach, k)
                found.append((np.full(len(best), query_id), self.ids[best], scores))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    def _rerank(self, query: np.ndarray, estimate: np.ndarray, reach: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Compares the query with the k best estimates, then with all that may reach the least of those."""
        chosen = estimate > -np.inf
        if chosen.sum() > k:
            first = np.argpartition(estimate, -k)[-k:]
            chosen = reach >= self._exact(first, query).min()
            chosen[first] = True
        rows = self._without_far(np.flatnonzero(chosen), query, k)
        scores = self._exact(rows, query)
        best = np.lexsort([self.ids[rows], -scores])[:k]
        return rows[best], scores[best]

    def _without_far(self, rows: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
        """The rows without those that miss the best k by more than rounding, told by a matrix product, which is quicker than exact scores."""
        if len(rows) <= k:
            return rows
        close = self.vectors[rows] @ query
        # Sums of the same products in another order differ by no more than this.
        rounding = len(query) * (np.finfo(float).eps * self.longest * np.linalg.norm(query) + np.finfo(float).tiny)
        return rows[~(close < np.partition(close, -k)[-k] - 2 * rounding)]

    def _exact(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        # Summed row by row, so that equal vectors have equal scores wherever they stand.
        return (self.vectors[rows] * query).sum(axis=1)


def _search(batches: Iterable[pa.RecordBatch], centres: dict[int, np.ndarray], k: int) -> Iterator[pa.RecordBatch]:
    """Streams the queries of each place past the part of the index that comes before them."""
    place, held, block = None, [], None
    for batch in batches:
        places = np.stack([batch.column(n).to_numpy() for n in ("dim", "block", "slice")], axis=1)
        edges = np.flatnonzero((np.diff(places, axis=0) != 0).any(axis=1)) + 1
        for start, end in zip([0, *edges], [*edges, len(places)]):
            rows = batch.slice(start, end - start)
            if tuple(places[start]) != place:
                place, held, block = tuple(places[start]), [], None
            asks = rows.column("is_query").to_numpy(zero_copy_only=False)
            if not asks.all():
                held.append(rows.filter(pa.array(~asks)))
            rows = rows.filter(pa.array(asks))
            if not len(rows) or not held:
                continue
            block = block or _Block(pa.Table.from_batches(held), centres.get(place[0]))
            yield block.nearest(rows.column("vec_id").to_numpy(), _matrix(rows.column("embedding")), k)


def search(index: DataFrame, centres: dict[int, np.ndarray], queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors of each query by inner product: query_id, rank, vec_id, score.

    ``queries`` has vec_id and embedding. A query never finds its own id, nor vectors of another
    length; unusable queries find nothing. Of rows that repeat an id, the smallest vector counts. Equal scores go to the smaller id.
    """
    rows, asked = index.count(), queries.count()
    tasks = 2 * index.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-rows // BLOCK_ROWS), min(-(-rows // LEAST_ROWS), tasks))
    slices = max(1, -(-asked // SLICE_QUERIES))

    def shard(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    held = index.withColumn("block", shard(blocks)).withColumn("slice", every(slices)).withColumn("is_query", F.lit(False))
    kind = index.schema["embedding"].dataType
    asking = (
        one_per_id(queries).withColumn("embedding", F.col("embedding").cast(kind))
        .withColumn("slice", shard(slices)).withColumn("block", every(blocks)).withColumn("is_query", F.lit(True)))
    found = (
        held.unionByName(asking, allowMissingColumns=True)
        .repartitionById(blocks * slices, F.col("block") * slices + F.col("slice"))
        .sortWithinPartitions("dim", "block", "slice", "is_query")
        .mapInArrow(lambda batches: _search(batches, centres, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth of them."""
    checkpoint_root(spark)
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    index, centres = build_index(vectors)
    return search(index.checkpoint(), centres, vectors.where("vec_id % 20 = 0"), 20)
