"""Mixing document sources to target weights by capped water-filling.

Each source has a weight and a size in words. A source may be repeated at most
``max_epochs`` times; what a capped source can't supply is shared among the
others by weight, until none is above its cap. Sources repeat whole as often as
their target allows; the remaining fraction is drawn from a seeded order of their
documents, up to the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.columns import WORD, read_documents
from keyedflow.session import checkpoint_root

MAX_EPOCHS = 3
SEED = 17
#: Slices of the seeded order of a source; running sums are taken within a slice.
SLICES = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, source_col: str = "source", period: int = 3) -> DataFrame:
    """Adds weight 1, 2, ... period, repeating, to sources ordered by code point, null last.

    One row per source is numbered in one window.
    """
    order = Window.orderBy(F.col(source_col).isNull(), F.col(source_col))
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % period + 1).cast("double"))


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to a table of sources with ``source_size`` and ``weight``.

    Targets sum to the total size. They are ``min(max_epochs * source_size, level * weight)``
    for one common level. Sources reach their caps in the order of cap / weight. For each
    place in that order, a level follows if the sources before it are capped; the highest that the
    next source can supply is the one. Sources with no
    words get 0.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    by_ratio = Window.orderBy("__ratio", "weight").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("__ratio", "weight").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sources.withColumn("__ratio", cap / F.col("weight"))
        .withColumn("__level", (
            F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(by_ratio), F.lit(0.0))
        ) / F.sum("weight").over(rest))
        .withColumn("__level", F.max(F.when(F.col("__level") <= F.col("__ratio"), F.col("__level"))).over(everything))
        .withColumn("target", F.least(cap, F.coalesce(F.col("__level") * F.col("weight"), cap)))
        .drop("__ratio", "__level")
    )


def take_to_targets(sizes: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """Words taken of every document so that each source meets its target.

    ``sizes`` has doc_id, source, size; ``targets`` has source, source_size, target. With r =
    target / source_size, every document is taken floor(r) times; the rest of the target is cut
    from the documents in seeded order, and the one at the cut is taken in part. Equal rows get
    equal places in the order only up to their id, so reruns agree.
    """
    keyed = sizes.withColumn("__order", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "__slice", F.pmod(F.shiftright("__order", 40), F.lit(SLICES)).cast("int"))
    earlier = Window.partitionBy("source").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        keyed.groupBy("source", "__slice").agg(F.sum("size").alias("__slice_size"))
        .withColumn("__before", F.coalesce(F.sum("__slice_size").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
        .select(F.col("source").alias("__source"), F.col("__slice").alias("__of"), "__before", "source_size", "target")
    )
    within = Window.partitionBy("source", "__slice").orderBy("__order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.round(F.col("target") - F.col("__whole") * F.col("source_size")).cast("long")
    before = F.col("__before") + F.col("__within")
    return (
        keyed.withColumn("__within", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(slices, F.col("source").eqNullSafe(F.col("__source")) & (F.col("__slice") == F.col("__of")))
        .withColumn("__whole", whole.cast("long"))
        .withColumn("taken", F.col("__whole") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - before)))
        .select(*sizes.columns, "source_size", "target", "taken")
    )


def mix_sources(docs: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Per document: size, source_size, target and taken, all in words.

    ``docs`` has doc_id, source and text; weights are cyclic. Null and empty texts have size 0
    and are never taken; a null source counts as a source of its own.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return take_to_targets(sizes, water_fill(cyclic_weights(sources), max_epochs), seed)


def mixed_documents(docs: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mix itself: documents repeated as often as they are taken, the last copy cut to the words taken of it.

    Documents of which nothing is taken go. ``n_chars`` follows a cut text. ``docs`` needs unique ids.
    """
    taken = mix_sources(docs, max_epochs, seed).select(F.col("doc_id").alias("__id"), F.col("size").alias("__size"), F.col("taken").alias("__taken"))
    copies = F.sequence(F.lit(1), F.ceil(F.col("__taken") / F.col("__size")).cast("int"))
    part = F.least(F.col("__size"), F.col("__taken") - (F.col("__copy") - 1) * F.col("__size"))
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = part < F.col("__size")
    mixed = (
        docs.join(taken.where("__taken > 0").dropDuplicates(["__id"]), F.col("doc_id") == F.col("__id"))
        .withColumn("__copy", F.explode(copies))
        .withColumn("text", F.when(cut, F.array_join(F.slice(pieces, F.lit(1), part.cast("int")), "")).otherwise(F.col("text")))
    )
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        mixed = mixed.withColumn("n_chars", F.when(cut, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return mixed.select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take of every document when sources share all words by weight, each repeated three times at most."""
    return mix_sources(read_documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken", "source")
