"""Document fingerprints by consistent weighted sampling.

A document is a bag of words. For every sample, each word draws gamma-distributed values that
depend on the word alone, and the smallest draw for the word's count wins. Two documents
draw the same winner with a probability equal to their generalised Jaccard similarity: the shared
counts over the larger ones. The share of equal samples estimates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.columns import read_documents
from keyedflow.session import checkpoint_root

SAMPLES = 32
#: Hexadecimal digits of a sample in the fingerprint.
DIGITS = 4
#: Sampled ids per range of documents, so that ranges are about equal.
IDS_PER_RANGE = 20
SEED = 31


def _uniform(bits: Column, shift: int) -> Column:
    """A number between 0 and 1, both excluded, from 21 bits of a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(0x1FFFFF)) + F.lit(0.5)) * F.lit(2.0 ** -21)


def _draw(bits: Column, log_count: Column) -> Column:
    """A word's draw for one sample, from 64 bits of its own; the smallest draw of a document wins.

    With r and c from Gamma(2, 1) and b uniform, the count is rounded down to exp(r * (t - b)) for an integer t, so
    that documents with about the same count draw the same; the draw is c / exp(r * (t - b + 1)). A gamma
    value is a sum of two exponential ones, -log(u) and -log(v), which b splits: r * b is -log(v). So the draw
    is c * u * (u * v) ** t, and t is 0 for a count of 1.
    """
    u, v = _uniform(bits, 0), _uniform(F.xxhash64(bits), 0)
    c = -F.log(_uniform(bits, 21) * _uniform(bits, 42))
    t = F.floor((log_count - F.log(v)) / -F.log(u * v))
    return c * u * F.when(log_count == 0, F.lit(1.0)).otherwise(F.pow(u * v, t))


def fingerprint_texts(texts: DataFrame, keys: list[str], text_col: str = "text", out_col: str = "fingerprint") -> DataFrame:
    """One row per key with the fingerprint of its text: SAMPLES groups of DIGITS hexadecimal digits.

    Words are what white space separates, in lower case. Texts without words, null ones included,
    have an empty fingerprint. Equal texts have equal fingerprints.
    """
    words = F.array_sort(F.filter(F.split(F.lower(text_col), r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    # Equal words stand together once sorted; a run of them is cut out as one string.
    runs = F.regexp_extract_all(F.concat(F.array_join(words, " "), F.lit(" ")), F.lit(r"([^ ]+ )\1*"), F.lit(0))
    word = F.substring_index("__run", " ", 1)
    counted = texts.select(*keys, F.explode_outer(runs).alias("__run")).select(
        *keys, F.when(F.col("__run").isNotNull(), F.xxhash64(word)).alias("__word"), F.log(F.length("__run") / (F.length(word) + 1)).alias("__log"))
    hashed = counted.select(*keys, "__log", *[F.xxhash64("__word", F.lit(i)).alias(f"__h{i}") for i in range(SAMPLES)])
    least = hashed.groupBy(*keys).agg(*[F.min(_draw(F.col(f"__h{i}"), F.col("__log"))).alias(f"__s{i}") for i in range(SAMPLES)])
    digits = [F.right(F.hex(F.xxhash64(f"__s{i}")), F.lit(DIGITS)) for i in range(SAMPLES)]
    return least.select(*keys, F.when(F.col("__s0").isNull(), "").otherwise(F.concat(*[F.lpad(d, DIGITS, "0") for d in digits])).alias(out_col))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal samples of two fingerprints; 1 for two empty ones, 0 for an empty one and another."""
    equal = sum((F.substring(one, i, DIGITS) == F.substring(other, i, DIGITS)).cast("int") for i in range(1, SAMPLES * DIGITS, DIGITS))
    return F.when((one == "") | (other == ""), (one == other).cast("double")).otherwise(equal / F.lit(float(SAMPLES)))


def _range_of(value: Column, starts: list[int]) -> Column:
    """How many of the sorted starts are at or below a value, by bisection."""
    if not starts:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(starts).bit_length()))]
    bounds = F.lit(starts)
    return F.aggregate(F.lit(steps), F.lit(0), lambda low, step: F.when(F.get(bounds, low + step - 1) <= value, low + step).otherwise(low))


def with_next(docs: DataFrame) -> DataFrame:
    """Adds ``next_id`` and ``next_text``, of the document with the next higher doc_id; the last one has the first.

    Documents are dealt out in ranges of ids. A sample of the ids gives the ranges' starts, and
    the document at a start also goes, as its last row, to the range before.
    """
    n, first = docs.agg(F.count("*"), F.min("doc_id")).first()
    if not n:
        return docs.withColumn("next_id", F.col("doc_id")).withColumn("next_text", F.col("text"))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled = docs.select("doc_id").where(F.col("doc_id") != first).sample(min(1.0, ranges * IDS_PER_RANGE / n), seed=SEED)
    starts = sorted(r.doc_id for r in sampled.collect())[IDS_PER_RANGE - 1::IDS_PER_RANGE]
    own = _range_of(F.col("doc_id"), starts)
    before = F.when(F.col("doc_id") == first, len(starts)).otherwise(own - 1)
    places = F.when(F.col("doc_id").isin(first, *starts), F.array(own, before)).otherwise(F.array(own))
    placed = docs.select("*", F.posexplode(places).alias("__copy", "__range"))
    order = Window.partitionBy("__range").orderBy("__copy", "doc_id")
    return (
        placed.withColumn("__next", F.lead(F.struct("doc_id", "text")).over(order)).where("__copy = 0")
        .select(*docs.columns, F.col("__next.doc_id").alias("next_id"), F.col("__next.text").alias("next_text")))


def edited(text: Column, following: Column) -> Column:
    """The text with its last quarter replaced by as much of the beginning of another."""
    cut = F.floor(F.length(text) / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - cut), F.substring(following, F.lit(1), cut))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, that of an edited version, and how alike they and the next document's are."""
    checkpoint_root(spark)
    docs = read_documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = fingerprint_texts(docs, ["doc_id"]).checkpoint()
    changed = with_next(docs).select(
        "doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), edited(F.col("text"), F.col("next_text")).alias("text"))
    changed = fingerprint_texts(
        changed.withColumn("edited_sha256", F.sha2(F.col("text").cast("binary"), 256)),
        ["doc_id", "next_id", "n_chars", "edited_sha256"], out_col="edited_fingerprint")
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("__next"))
    return changed.join(own, "doc_id").join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("__next")).alias("near_next"))
