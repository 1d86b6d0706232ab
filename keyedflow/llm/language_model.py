"""A word n-gram model as a weighted backoff automaton, trained and applied at the size of the corpus.

States are n-grams; a state's arcs lead to the words that follow it at least LEAST times in the training texts. Where a
state has no arc for the next word, its failure arc leads, at a cost, to the state without the first word, down to the
single words. A place's log probability is a sum over the word and the longer n-grams that end there: each adds what
its arc gains over the way through the failure arc, and what failing from its own state costs. So these weights form a
table that grows with the corpus. Frequent n-grams are looked up in a broadcast part of it, all others are joined.
Words and n-grams are known by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.columns import fold, read_documents
from keyedflow.llm.shingles import mix, text_blocks, word_hashes
from keyedflow.session import checkpoint_root, releasing_shuffles, scratch_dir, ship_to_executors

ORDER = 3
#: An n-gram is an arc from this number of occurrences on, whatever the size of the corpus.
LEAST = 3
#: An n-gram with this share of all words has its weight in a broadcast table, which so has a bounded size.
BROADCAST_SHARE = 1 / 2_097_152
#: Bits that tell which n-grams can't be arcs. The fuller they are, the more n-grams are looked up in vain.
FILTER_BITS = 1 << 27
#: Stands for the end of a text among the hashed words.
TEXT_END = np.uint64(3)
#: Hashes counted together before they go to the shuffle.
PENDING = 4_000_000
#: Rows that leave a Python worker at once, so that neither side holds all pending ones a second time.
BATCH_ROWS = 100_000
#: Parts of the documents that are scored one after another, so that only one part's n-grams are on disk at a time.
PASSES = 2

Counted = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted value, and whether it is there."""
    if not len(sorted_values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return at, sorted_values[at] == wanted


def closed_words(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of a block's texts, each text closed by its end, and the text that each belongs to."""
    _, _, words, first = word_hashes(block)
    return np.insert(words, first[1:], TEXT_END), np.repeat(np.arange(len(block)), np.diff(first) + 1)


def joined(suffixes: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """The hashes of n-grams from those of their parts without the first and without the last word."""
    return mix(suffixes * np.uint64(3) + contexts)


def before(grams: np.ndarray) -> np.ndarray:
    """The n-gram that ends one place earlier."""
    return np.concatenate([np.zeros(1, np.uint64), grams[:-1]])


def within(texts: np.ndarray, length: int) -> np.ndarray:
    """Whether the n-gram of a length that ends at each place lies within one text."""
    inside = np.zeros(len(texts), bool)
    inside[length - 1:] = texts[length - 1:] == texts[:len(texts) - length + 1]
    return inside


def maybe(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """False for n-grams that are surely not among those that :func:`_filter` took."""
    at = grams & np.uint64(FILTER_BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _filter(grams: DataFrame) -> np.ndarray:
    at = F.col("gram").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = grams.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, held in zip(parts.column("part").to_pylist(), parts.column("bits")):
        held = np.frombuffer(held.as_buffer(), np.uint8)
        bits[(part - 1) * len(held):part * len(held)] = held
    return bits


def _batches(names: list[str], *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(columns[0]), BATCH_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(c[at:at + BATCH_ROWS].view(np.int64)) for c in columns], names=names)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts words in training texts; those of other texts count 0."""

    def unique(pending: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        words, counts = np.unique(np.concatenate([w[trained] for w, trained in pending]), return_counts=True)
        others = np.setdiff1d(np.concatenate([w[~trained] for w, trained in pending]), words)
        return _batches(["gram", "n"], np.concatenate([words, others]), np.concatenate([counts, np.zeros(len(others), np.int64)]))

    pending, size = [], 0
    for words, _, trained in _places(batches):
        pending.append((words, trained))
        size += len(words)
        if size >= PENDING:
            yield from unique(pending)
            pending, size = [], 0
    if pending:
        yield from unique(pending)


def _places(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every place of a block of texts its word, its text and whether the text is for training."""
    for batch in batches:
        trained, done = np.array(batch.column("train").to_pylist(), dtype=bool), 0
        for block in text_blocks(batch.column("text").to_pylist()):
            words, texts = closed_words(block)
            yield words, texts, trained[done:done + len(block)][texts]
            done += len(block)


def _count_grams(length: int, shorter: Callable[[], np.ndarray]) -> Counted:
    """Counts n-grams of a length in training texts; those with a part that is too rare can't be frequent and are left out."""

    def unique(pending: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for part in range(8):  # an eighth of the contexts at a time takes little memory
            suffixes, contexts = np.concatenate([p[:, p[1] >> np.uint64(61) == part] for p in pending], axis=1)
            order = np.lexsort((suffixes, contexts))  # equal neighbours compress well
            suffixes, contexts = suffixes[order], contexts[order]
            new = np.ones(len(suffixes), bool)
            new[1:] = (suffixes[1:] != suffixes[:-1]) | (contexts[1:] != contexts[:-1])
            at = np.flatnonzero(new)
            yield from _batches(["suffix", "context", "n"], suffixes[at], contexts[at], np.diff(at, append=len(new)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size, bits = [], 0, shorter()
        for grams, texts, use in _places(batches):
            for _ in range(2, length):
                grams = joined(grams, before(grams))
            part = maybe(bits, grams)
            use = use & within(texts, length) & part & np.concatenate([[False], part[:-1]])
            pending.append(np.stack([grams[use], before(grams)[use]]))
            size += int(use.sum())
            if size >= PENDING:
                yield from unique(pending)
                pending, size = [], 0
        if pending:
            yield from unique(pending)

    return count


def _named(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = (batch.column(c).to_numpy().view(np.uint64) for c in ("suffix", "context"))
        yield pa.RecordBatch.from_arrays([pa.array(joined(*parts).view(np.int64)), *batch.columns], names=["gram", *batch.schema.names])


def _stored(table: DataFrame, name: str) -> DataFrame:
    """The table read back from compressed files of its own, which take far less room than a checkpoint."""
    path = scratch_dir(table.sparkSession, name)
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _arcs(texts: DataFrame, shorter: DataFrame, may_be_shorter: np.ndarray, length: int, discount: float) -> tuple[DataFrame, DataFrame]:
    """The arcs of one length with their chance and what they gain over failing, and the states they leave with the cost of failing.

    ``shorter`` has the n-grams one word shorter that occur at least LEAST times: gram, n and chance, the log10 probability of the last word.
    ``may_be_shorter`` is the filter of these.
    """
    bits = texts.sparkSession.sparkContext.broadcast(may_be_shorter)
    counted = texts.mapInArrow(_count_grams(length, lambda: bits.value), "suffix long, context long, n long") \
        .groupBy("suffix", "context").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST)
    of_state = Window.partitionBy("context")
    # A state keeps, for failing, what its discounted arcs leave. One of its arcs tells about it, which spares grouping them again.
    left = 1 - F.sum((F.col("n") - discount) / F.col("total")).over(of_state)
    leaving = counted.join(shorter.select(F.col("gram").alias("context"), F.col("n").alias("total")), "context") \
        .withColumns({"failure": F.log10(F.greatest(left, F.lit(1e-9))), "first": F.col("suffix") == F.min("suffix").over(of_state)})
    failing = F.col("failure") + F.col("lower")
    # The n-grams get their own hashes last, as hashes don't compress in a shuffle.
    arcs = leaving.join(shorter.select(F.col("gram").alias("suffix"), F.col("chance").alias("lower")), "suffix") \
        .withColumn("chance", F.log10(F.pow(F.lit(10.0), failing) + (F.col("n") - discount) / F.col("total"))) \
        .select("suffix", "context", "n", "chance", (F.col("chance") - failing).alias("weight"), "total", "failure", "first")
    fields = ", ".join(f"{name} {kind}" for name, kind in arcs.dtypes)
    arcs = _stored(arcs.mapInArrow(_named, f"gram long, {fields}").drop("suffix"), f"arcs-{length}")
    bits.destroy()
    return arcs, arcs.where("first").select(F.col("context").alias("gram"), F.col("total").alias("n"), F.col("failure").alias("weight"))


def score_texts(docs: DataFrame, trained_on: Column) -> DataFrame:
    """Per document the log10 probability of its text by word counts and by the backoff automaton.

    ``docs`` has doc_id (unique; rows without one are left out) and text; ``trained_on`` tells which documents the model learns from. Every text
    ends with one end token; null and empty texts have only that. As many words
    are taken to be missing from the training texts as they have, all equally likely. The result has n_tokens, n_known (tokens that training texts have), train_tokens, base_score
    (word counts plus one half) and score.
    """
    spark = docs.sparkSession
    ship_to_executors(spark)
    checkpoint_root(spark)
    docs = docs.where("doc_id is not null")
    texts = docs.select("text", F.coalesce(trained_on, F.lit(False)).alias("train"))
    with releasing_shuffles(spark):
        words = _stored(texts.mapInArrow(_count_words, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "words")
    total, kinds, once, twice = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    # What seen words give up is shared by as many unseen ones, so that one of those is never likelier than a word seen once.
    given = discount / 2
    chance = F.log10(F.when(F.col("n") > 0, F.col("n") - given).otherwise(given) / max(total, 1))
    nothing = [F.lit(0).alias("known"), F.lit(0.0).alias("base")]
    weights = words.select("gram", "n", (F.col("n") > 0).cast("int").alias("known"), F.log10(F.col("n") + 0.5).alias("base"), chance.alias("weight"))
    shorter = words.where(F.col("n") >= LEAST).withColumn("chance", chance)
    with releasing_shuffles(spark):
        filters = [_filter(shorter)]
        for length in range(2, ORDER + 1):
            shorter, states = _arcs(texts, shorter, filters[-1], length, discount)
            for part in (shorter, states):
                weights = weights.unionByName(part.select("gram", "n", *nothing, "weight"))
            filters.append(_filter(shorter))
        # An n-gram's rows, as a word or an arc and as a state, have the same count and so are broadcast together.
        frequent = weights.where(F.col("n") >= max(1, total * BROADCAST_SHARE)).groupBy("gram") \
            .agg(F.sum("known").alias("known"), F.sum("base").alias("base"), F.sum("weight").alias("weight")).toArrow().sort_by("gram")
    table = spark.sparkContext.broadcast(([frequent.column(c).to_numpy() for c in frequent.column_names], filters[1:]))

    def traverse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text with the sums of its frequent n-grams, and one for each other n-gram that may have a weight."""
        (hashes, *values), filters = table.value
        for batch in batches:
            ids, done = batch.column("doc_id").to_numpy(), 0
            for block in text_blocks(batch.column("text").to_pylist()):
                grams, texts = closed_words(block)
                size = len(block)
                own = ids[done:done + size]
                done += size
                sums, rare, owners = np.zeros((3, size)), [], []
                tokens = np.bincount(texts, minlength=size)
                for length in range(1, ORDER + 1):
                    places, looked_up = texts, grams
                    if length > 1:
                        grams = joined(grams, before(grams))
                        use = within(texts, length) & maybe(filters[length - 2], grams)
                        places, looked_up = texts[use], grams[use]
                    at, hit = find(hashes, looked_up.view(np.int64))
                    for summed, value in zip(sums, values):
                        summed += np.bincount(places[hit], value[at[hit]], size)
                    rare.append(looked_up[~hit].view(np.int64))
                    owners.append(own[places[~hit]])
                of_text = pa.StructArray.from_arrays([pa.array(tokens.astype(np.int64)), *map(pa.array, sums)], ["tokens", "known", "base", "score"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([own, *rare])), pa.array(np.concatenate([own, *owners])),
                    pa.concat_arrays([of_text, pa.nulls(sum(map(len, rare)), of_text.type)]),
                ], names=["key", "doc_id", "sums"])

    # With the hashes first, the columns that repeat stand together, and rows compress better in the shuffles.
    rest = weights.select("gram", "weight", "known", "base")

    def summed(docs: DataFrame) -> DataFrame:
        parts = docs.select("doc_id", "text").mapInArrow(
            traverse, "key long, doc_id long, sums struct<tokens: long, known: double, base: double, score: double>")
        # One that matches both a word or an arc and a state adds the weights of both. A text's own row matches nothing. Hashing spares
        # a sort of all places; what is hashed has few rows for each n-gram and so spreads evenly.
        return parts.join(rest.hint("shuffle_hash"), (F.col("key") == F.col("gram")) & F.col("sums").isNull(), "left").groupBy("doc_id").agg(
            F.sum("sums.tokens").alias("n_tokens"),
            F.sum(F.coalesce("sums.known", "known", F.lit(0.0))).cast("long").alias("n_known"),
            F.sum(F.coalesce("sums.base", "base", F.lit(0.0))).alias("base"),
            F.sum(F.coalesce("sums.score", "weight", F.lit(0.0))).alias("score"))

    scale = math.log10(total + 0.5 * (kinds + 1))
    with releasing_shuffles(spark):
        scored = reduce(DataFrame.union, [
            _stored(summed(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(PASSES)) == n)), "scores") for n in range(PASSES)])
    table.destroy()
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(scale)).alias("base_score"), "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability, with the model learned from documents outside fold 1."""
    held_out = fold(F.col("doc_id")) == 1
    scored = score_texts(read_documents(spark, data_dir), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
