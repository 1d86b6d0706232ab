"""Toxicity scores from a weighted finite-state grammar of clauses.

Insults are learned from labelled documents, as whole words or word beginnings. Small transducers
for targets, negation, reported speech and threats run side by side over the words of a
clause; their joint state when an insult or a threat appears names the kind of match, and each kind
has a weight, also learned. Words outside matched clauses have no say.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.columns import fold, read_documents
from keyedflow.session import checkpoint_root, ship_to_executors

#: Labelled documents that the grammar learns from, at most; taken in hash order of their ids.
MAX_TRAINING = 12_000
#: Insult candidates that are weighed against each other.
MAX_CANDIDATES = 3_000
STEMS = range(3, 9)
#: Evidence for an insult against that for the clearest one, at least.
RARE = 0.05
#: Toxic documents with an insult to clean ones with it, at least.
MIN_ODDS = 20

TARGETS = frozenset("you your yours u ur he she they him her them his their du dich dir ihr tu te toi vous tú usted ustedes".split())
NEGATIONS = frozenset("not no never isn't aren't wasn't don't doesn't nicht kein keine nie ne pas jamais nunca".split())
REPORTS = frozenset("said says called calls wrote told quoted claimed reported sagte schrieb dit écrit dijo escribió".split())
THREATS = frozenset("kill hurt destroy beat shoot stab burn punish töten tuer matar".split())

CLAUSE = re.compile(r"[^.!?;\n]+")
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")

#: Each transducer: the words that switch it on, and for how many words it stays on.
TRANSDUCERS = {"target": (TARGETS, 6), "negation": (NEGATIONS, 3), "report": (REPORTS, 8), "threat": (THREATS, 4)}
#: How much of a match's weight remains in a state, before labels have their say.
CONTEXT = {"target": 1.0, "negation": 0.7, "report": 0.8, "threat": 1.0}


def compose() -> dict[tuple[str, ...], float]:
    """The joint states of the transducers with the product of their weights."""
    states = product(*((None, name) for name in TRANSDUCERS))
    return {tuple(filter(None, s)): math.prod(CONTEXT[n] for n in s if n) for s in states}


@dataclass
class Grammar:
    """Insults, as words (closed by a space) or word beginnings, with their weights.

    ``spared`` has harmless words that begin like insults, ``kinds`` the weights of the joint states,
    ``silent`` the chance that a text without a match is toxic.
    """

    insults: dict[str, float]
    spared: set[str] = field(default_factory=set)
    kinds: dict[tuple[str, ...], float] = field(default_factory=compose)
    silent: float = 0.05

    def __post_init__(self):
        self.words = ahocorasick.Automaton()
        for word in {*(w.rstrip() for w in self.insults), *THREATS}:
            self.words.add_word(word, word)
        self.words.make_automaton()
        self.sizes = sorted({len(w) for w in self.insults if not w.endswith(" ")})

    def insult(self, word: str) -> str | None:
        """The learned insult that a word is or begins with."""
        if word in self.spared:
            return None
        if word + " " in self.insults:
            return word + " "
        return next((word[:n] for n in self.sizes if word[:n] in self.insults), None)

    def matches(self, text: str | None) -> Iterator[tuple[str | None, tuple[str, ...]]]:
        """The insults of a text with their kinds; a threat against a target counts without one."""
        text = (text or "").lower()
        near = []
        for end, word in self.words.iter(text):
            start = end - len(word)
            if start < 0 or not text[start].isalpha():
                near.append(end)
        if not near:
            return
        spots = iter(near)
        spot = next(spots)
        for clause in CLAUSE.finditer(text):
            if spot >= clause.end():
                continue
            on = dict.fromkeys(TRANSDUCERS, 0)
            for token in TOKEN.finditer(clause[0]):
                word = token[0]
                for name, (words, length) in TRANSDUCERS.items():
                    on[name] = length if word in words else max(0, on[name] - 1)
                found = self.insult(word)
                state = tuple(name for name in TRANSDUCERS if on[name])
                if found or (word in TARGETS and on["threat"]):
                    yield found, state
            while spot is not None and spot < clause.end():
                spot = next(spots, None)
            if spot is None:
                return

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic: one less the chance that none of its matches is meant."""
        clean = 1 - self.silent
        for insult, kind in self.matches(text):
            clean *= 1 - self.kinds[kind] * (self.insults[insult] if insult else 0.6)
        return 1 - clean


def _evidence(toxic: int, clean: int, rate: float) -> float:
    """Log-likelihood gained by a feature's own toxic rate over the general one; negative for harmless features."""
    n = toxic + clean
    gain = sum(k * math.log(k / n / r) for k, r in ((toxic, rate), (clean, 1 - rate)) if k)
    return gain if toxic > n * rate else -gain


def _count_features(features: Callable[[str], set[str]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts, per feature of a text, the toxic and the clean texts that have it."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                (toxic if label else clean).update(features(text))
        names = [*toxic, *(w for w in clean if w not in toxic)]
        for at in range(0, len(names), 50_000):
            part = names[at:at + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.string()), pa.array([toxic[w] for w in part], pa.int64()), pa.array([clean[w] for w in part], pa.int64())],
                names=["feature", "toxic", "clean"])

    return count


def _feature_counts(sample: DataFrame, features: Callable[[str], set[str]]) -> DataFrame:
    counted = sample.select("text", "toxic").mapInArrow(_count_features(features), "feature string, toxic long, clean long")
    return counted.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _words(text: str) -> set[str]:
    return set(TOKEN.findall(text.lower()))


def learn_grammar(labelled: DataFrame) -> Grammar:
    """Learns insults and the weights of their kinds from documents with doc_id, text and toxic (0 or 1).

    The rows must be few enough for one machine's counts. Rows without text or label don't count and equal
    texts count once. Words that clean documents share are harmless, whatever they begin with. Of the other
    words and their beginnings, those become insults that toxic documents have far beyond chance.
    Without toxic rows the grammar knows threats only.
    """
    ship_to_executors(labelled.sparkSession)
    checkpoint_root(labelled.sparkSession)
    sample = (
        labelled.where(F.col("text").isNotNull() & F.col("toxic").isNotNull())
        .select(F.xxhash64("text").alias("hash"), "text", F.col("toxic").cast("int").alias("toxic")))
    sample = sample.groupBy("hash").agg(F.max(F.struct("toxic", "text")).alias("row")).select("hash", "row.*").checkpoint()
    n, positive = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not positive or positive == n:
        return Grammar({})
    rate = positive / n
    shared = _feature_counts(sample, _words).where((F.col("clean") >= 2) & (F.col("clean") > F.col("toxic")))
    harmless = frozenset(r.feature for r in shared.select("feature").collect())

    def suspects(text: str) -> set[str]:
        words = _words(text) - harmless
        return {w + " " for w in words} | {w[:n] for w in words for n in STEMS if len(w) >= n}

    seen = _feature_counts(sample, suspects).where(F.col("toxic") + F.col("clean") >= 4).checkpoint()
    # The more features there are, the more often chance alone makes one look guilty.
    least = math.log(seen.count() + 1) + 1
    found = sorted(
        ((_evidence(r.toxic, r.clean, rate), r) for r in seen.where(F.col("toxic") >= MIN_ODDS * F.col("clean")).orderBy(
            F.desc("toxic"), "feature").limit(MAX_CANDIDATES).collect()),
        key=lambda x: (-round(x[0], 6), len(x[1].feature), x[1].feature))
    # What few toxic documents share is likelier the mark of some copies than an insult.
    least = max([least, *(RARE * evidence for evidence, _ in found[:1])])
    insults: dict[str, float] = {}
    for evidence, r in found:
        nested = any(r.feature[:n] in insults for n in STEMS) or any(w.startswith(r.feature) for w in insults)
        if evidence >= least and not nested:
            insults[r.feature] = (r.toxic + 1) / (r.toxic + r.clean + 1.2)
    spared = {w for w in harmless if any(w[:n] in insults for n in STEMS)}
    grammar = Grammar(insults, spared)

    def kinds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = Grammar(insults, spared)
        for batch in batches:
            seen = [sorted({",".join(kind) for w, kind in learned.matches(t) if w}) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(seen, pa.list_(pa.string()))], names=["toxic", "kinds"])

    for r in sample.select("text", "toxic").mapInArrow(kinds, "toxic int, kinds array<string>").select(
            "toxic", F.explode("kinds").alias("kind")).groupBy("kind").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).collect():
        kind = tuple(filter(None, r.kind.split(",")))
        grammar.kinds[kind] = (r.t + 2 * grammar.kinds[kind]) / (r.n + 2)
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Adds ``score`` (0 to 1) from the whole ``text``; null and empty texts get the grammar's lowest score."""
    ship_to_executors(docs.sparkSession)
    parts = (grammar.insults, grammar.spared, grammar.kinds, grammar.silent)

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = Grammar(*parts)
        for batch in batches:
            values = [learned.score(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.float64())], names=[*batch.schema.names, "score"])

    kept = [c for c in docs.columns if c != "score"]
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*kept).mapInArrow(scores, f"{fields}, score double")


def learn_from_labels(docs: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING) -> Grammar:
    """A grammar from the labelled documents outside fold 0, ``max_training`` at most."""
    chosen = (
        labels.where(fold(F.col("doc_id")) != 0).where(F.col("toxic").isNotNull())
        .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training))
    return learn_grammar(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, with the grammar learned from labelled documents outside fold 0."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    grammar = learn_from_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, grammar).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
