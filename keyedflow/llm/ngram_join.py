"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

The join asks which documents hang together, so it works on set relations instead of all pairs:

1. Equal sets are one class; only its smallest document goes on.
2. Sets that agree in a few minimum hashes are compared with the smallest such set. What passes is linked,
   and from then on has its leader's answers: no two sets already connected are compared again.
3. An inverted index finds every link that is left. A set is listed under its rarest n-grams only, as many as
   a similar set can't all lack. Lists are cut into blocks by set size, and a set opens only the blocks
   within its reach; within them, the n-gram's positions bound what two sets can still share.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.columns import read_documents
from keyedflow.llm.components import connected_components
from keyedflow.llm.shingles import mix, shingle_sets
from keyedflow.session import checkpoint_root, ship_to_executors

WIDTH = 5
#: Per cent of the union that two linked sets share.
THRESHOLD = 80
#: Minimum-hash keys per set for finding its leader, and hashes per key.
KEYS, HASHES = 8, 4
#: Buckets in which n-grams are counted, so that rare ones come first in the index. One number each is broadcast.
ORDER_BUCKETS = 1 << 18
#: Bits of a table that marks what is needed; what shares a bit with it comes along and is dropped later.
MARK_BITS = 1 << 25


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its set's size, a 128-bit digest and the keys for finding a leader."""
    seeds = mix(np.arange(1, KEYS * HASHES + 1, dtype=np.uint64))
    odd = seeds[:HASHES] | np.uint64(1)
    for batch in batches:
        sizes, digests, keys = [], [], []
        for grams in shingle_sets(batch.column("text").to_pylist()):
            sizes.append(len(grams))
            digests.append([mix(grams).sum(dtype=np.uint64), mix(grams ^ seeds[0]).sum(dtype=np.uint64)])
            # The hashes are random already; multiplying by an odd number orders them anew.
            least = np.array([(grams * (s | np.uint64(1))).min() if len(grams) else 0 for s in seeds], dtype=np.uint64)
            keys.append(mix((least.reshape(KEYS, HASHES) * odd).sum(axis=1, dtype=np.uint64)))
        table = np.concatenate([np.array(digests, np.uint64).reshape(-1, 2), np.array(keys, np.uint64).reshape(-1, KEYS)], axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), *map(pa.array, table.astype(np.int64).T)],
            names=["doc_id", "size", "d0", "d1", *(f"k{i}" for i in range(KEYS))])


def _gram_counts(docs: DataFrame) -> np.ndarray:
    """How often n-grams of each bucket occur in the documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ORDER_BUCKETS, dtype=np.int64)
        for batch in batches:
            for grams in shingle_sets(batch.column("text").to_pylist(), WIDTH):
                np.add.at(counts, grams % np.uint64(ORDER_BUCKETS), 1)
        used = np.flatnonzero(counts)
        for at in range(0, len(used), 100_000):
            part = used[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part])], names=["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(ORDER_BUCKETS, dtype=np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def _prefix(size: int) -> int:
    """How many n-grams of a set a similar set can't all lack."""
    return size - math.ceil(size * THRESHOLD / 100) + 1 if size else 0


def _marks(spots: DataFrame) -> Broadcast[np.ndarray]:
    """A bit table with the bits of ``spot`` (0 to MARK_BITS) set; its size is fixed."""
    words = spots.groupBy(F.shiftright("spot", 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(spot & 31 as int))")).alias("bits")).toArrow()
    marks = np.zeros(MARK_BITS >> 5, dtype=np.uint32)
    marks[words.column("word").to_numpy()] = words.column("bits").to_numpy().astype(np.uint32)
    return spots.sparkSession.sparkContext.broadcast(marks)


def _marked(marks: np.ndarray, spots: np.ndarray) -> np.ndarray:
    return (marks[spots >> 5] >> (spots & 31).astype(np.uint32)) & 1 == 1


def _packed_texts(docs: DataFrame, marks: Broadcast[np.ndarray]) -> DataFrame:
    """The marked documents (id, packed) with their texts compressed, which takes about a third of the room of their sets."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.filter(pa.array(_marked(marks.value, batch.column("spot").to_numpy())))
            packed = [pa.compress((t.as_py() or "").encode(), "zstd", asbytes=True) for t in rows.column("text")]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(packed, pa.binary())], names=["id", "packed"])

    return docs.select("doc_id", "text", _spot("doc_id")).mapInArrow(pack, "id long, packed binary")


def _packed_sets(packed: pa.Array) -> list[np.ndarray]:
    """The n-gram sets of compressed texts."""
    return list(shingle_sets([pa.input_stream(pa.BufferReader(t.as_buffer()), compression="zstd").read().decode() for t in packed], WIDTH))


def _spot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(MARK_BITS)).alias("spot")


def _similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Those of the pairs (a, b) with texts whose sets are similar enough."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = batch.slice(at, 256)
            # Neighbouring pairs often share a text.
            texts = pa.concat_arrays([rows.column("text_a"), rows.column("text_b")]).dictionary_encode()
            sets, which = _packed_sets(texts.dictionary), texts.indices.to_numpy().reshape(2, -1).T
            both = [(len(np.intersect1d(sets[a], sets[b], assume_unique=True)), len(sets[a]) + len(sets[b])) for a, b in which]
            yield rows.select(["a", "b"]).filter(pa.array([n * 100 >= (total - n) * THRESHOLD for n, total in both], pa.bool_()))


def _linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, by their whole texts.

    Only the texts of documents marked as part of a pair are moved.
    """
    pairs = pairs.checkpoint()
    texts = _packed_texts(docs, _marks(pairs.select(_spot("a")).union(pairs.select(_spot("b")))))
    return (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("packed").alias("text_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("packed").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a long, b long"))


def _lists(docs: DataFrame, counts: Broadcast[np.ndarray], listed: Broadcast[np.ndarray], marks: Broadcast[np.ndarray] | None = None) -> DataFrame:
    """The index: each ``listed`` document's set under its rarest n-grams, with its size and the n-gram's place in its order.

    With ``marks``, only marked n-grams.
    """

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(_marked(listed.value, batch.column("spot").to_numpy())))
            ids = iter(batch.column("doc_id").to_pylist())
            for at in range(0, batch.num_rows, 256):
                parts = [np.zeros((4, 0), np.int64)]
                for grams in shingle_sets(batch.column("text").slice(at, 256).to_pylist(), WIDTH):
                    order = np.lexsort((grams, counts.value[grams % np.uint64(ORDER_BUCKETS)]))[:_prefix(len(grams))]
                    first = grams[order].view(np.int64)
                    rows = np.stack([first, np.full(len(first), next(ids)), np.full(len(first), len(grams)), np.arange(len(first))])
                    parts.append(rows if marks is None else rows[:, _marked(marks.value, first & (MARK_BITS - 1))])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(parts, axis=1)], names=["gram", "id", "size", "place"])

    return docs.select("doc_id", "text", _spot("doc_id")).mapInArrow(index, "gram long, id long, size long, place long")


def _candidates(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of sets in different groups that share an indexed n-gram and may be similar.

    ``members`` has every document's class and the group of classes connected so far (member, id, group).
    """
    counts = docs.sparkSession.sparkContext.broadcast(_gram_counts(docs))
    # Of equal sets only the first is listed.
    first = members.where("member = id").select("id", "group")
    firsts = _marks(first.select(_spot("id")))
    shared = _lists(docs, counts, firsts).groupBy("gram").count().where("count > 1").select(F.col("gram").alias("__gram")).checkpoint()
    marks = _marks(shared.select(F.col("__gram").bitwiseAND(F.lit(MARK_BITS - 1)).alias("spot")))
    listed = (
        _lists(docs, counts, firsts, marks).join(shared, F.col("gram") == F.col("__gram")).drop("__gram").join(first, "id")).checkpoint()
    # Every pair of different groups has a member outside the list's largest group.
    largest = (
        listed.groupBy("gram", "group").count().groupBy("gram")
        .agg(F.max(F.struct("count", "group"))["group"].alias("main"), F.count("*").alias("groups"))
        .where("groups > 1").select(F.col("gram").alias("__gram"), "main"))
    # A block spans sizes up to one quarter apart, which is as far as similar sets can be.
    block = F.floor(F.log(100 / THRESHOLD, F.col("size")) + 1e-9).cast("int")
    probes = (
        listed.join(largest, F.col("gram") == F.col("__gram")).where("group != main")
        .select("gram", F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("place").alias("place_a"),
                F.col("group").alias("group_a"), F.explode(F.array(block - 1, block, block + 1)).alias("block")))
    needed = (F.col("size_a") + F.col("size")) * (THRESHOLD / (100 + THRESHOLD)) - 1e-6
    return (
        probes.join(listed.withColumn("block", block), ["gram", "block"])
        .where(F.col("group_a") != F.col("group"))
        .where(F.least(F.col("size_a") - F.col("place_a"), F.col("size") - F.col("place")) >= needed)
        .where(F.least("size_a", "size") * 100 >= F.greatest("size_a", "size") * THRESHOLD)
        .select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct())


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per document: ``n_shingles``, the size of its n-gram set, and ``component_id``, the smallest document linked to it.

    ``docs`` has doc_id (unique; rows without one are left out) and text; other columns are ignored. Two documents are linked when
    their sets share 80 % of their union; components follow links over any number of steps. A text of fewer
    than five words counts as one n-gram. Null texts and texts without words have size 0 and stand alone.
    """
    spark = docs.sparkSession
    ship_to_executors(spark)
    checkpoint_root(spark)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    keys = [f"k{i}" for i in range(KEYS)]
    signed = docs.mapInArrow(_signatures, "doc_id long, size long, d0 long, d1 long, " + ", ".join(f"{k} long" for k in keys)).checkpoint()
    classes = signed.where("size > 0").groupBy("size", "d0", "d1", *keys).agg(F.min("doc_id").alias("id")).checkpoint()

    keyed = classes.select("id", "size", F.posexplode(F.array(*keys)).alias("key", "value"))
    leaders = keyed.groupBy("key", "value").agg(F.min(F.struct("id", "size")).alias("first")).select(
        F.col("key").alias("__key"), (F.col("value") + F.lit(0)).alias("__value"), F.col("first.id").alias("leader"), F.col("first.size").alias("led_size"))
    # Sets whose sizes differ too much can't be similar, so theirs need not be moved.
    led = keyed.join(leaders, (F.col("key") == F.col("__key")) & (F.col("value") == F.col("__value"))).where(
        F.least("size", "led_size") * 100 >= F.greatest("size", "led_size") * THRESHOLD)
    stars = _linked(led.where("leader != id").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct(), docs).checkpoint()

    def grouped(links: DataFrame) -> DataFrame:
        groups = connected_components(links)
        labels = classes.join(groups, F.col("id") == F.col("node"), "left").select(
            "id", F.col("d0").alias("__d0"), F.col("d1").alias("__d1"), F.coalesce("component", "id").alias("group"))
        return signed.join(labels, (F.col("d0") == F.col("__d0")) & (F.col("d1") == F.col("__d1")), "left")

    members = grouped(stars).select(F.col("doc_id").alias("member"), "id", "group")
    found = _linked(_candidates(docs, members), docs)
    return grouped(stars.union(found)).select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("group", "doc_id").alias("component_id"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of every group of linked ones, that with the smallest id stays.

    Of rows with equal ids one stays; rows without an id go.
    """
    kept = similar_documents(docs).where("component_id = doc_id").select(F.col("doc_id").alias("__id"))
    return docs.join(kept, F.col("doc_id") == F.col("__id"), "left_semi").dropDuplicates(["doc_id"])


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the component of near copies that it belongs to."""
    return similar_documents(read_documents(spark, data_dir))
