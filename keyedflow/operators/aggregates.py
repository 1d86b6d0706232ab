"""Per-key aggregates over keyed records.

Records of one key are folded in log order: by partition, then offset. The
folds used here (count, character total, concatenation, running values) are
associative, so every key is cut into *segments*, the key's records inside
one block of consecutive offsets of one partition. Segments aggregate in
parallel and are then combined in (partition, block) order. A hot key thus
spreads over as many tasks as it has segments; only the combine step sees
one row per segment.

A user fold without a merge function (:func:`fold_by_key`) cannot be split;
it streams each key's records through one task in order, holding only the
accumulator in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import pickle

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.functions.text import utf16_length
from keyedflow.operators.ordering import BLOCK_COL, DEFAULT_BLOCK, with_block
from keyedflow.session import ship_to_executors

SEPARATOR = " "


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ordered_join(value_col: str, order_cols: Sequence[str], sep: str = SEPARATOR) -> Column:
    """Aggregate that joins values with ``sep`` in ``order_cols`` order.

    Empty values keep their place ('a' then '' gives 'a '); nulls are
    skipped, so callers drop null values first where they must not count.
    """
    order = ", ".join(_q(c) for c in order_cols)
    sep_sql = sep.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"listagg({_q(value_col)}, '{sep_sql}') WITHIN GROUP (ORDER BY {order})")


def clustered_records(records: DataFrame, key_cols: Sequence[str], block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per record, clustered by segment (key, partition, block).

    Redelivered copies are removed first (copies are equal in every column,
    so a distinct over the row keeps one); the distinct aggregates map-side,
    so even a record with very many copies costs one row per map task in
    the shuffle. A second exchange then gathers each segment into one task.
    """
    seg_cols = [*key_cols, "partition", BLOCK_COL]
    return with_block(records.distinct(), "offset", block_size).repartition(*seg_cols)


def segment_totals(clustered: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count, UTF-16 character total, concatenation and latest ts per segment."""
    seg_cols = [*key_cols, "partition", BLOCK_COL]
    return clustered.groupBy(*seg_cols).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(utf16_length("value")).alias("n_chars"),
        ordered_join("value", ["offset"]).alias("reduced"),
        F.max("ts").alias("ts"),
    )


def key_aggregates(records: DataFrame, key_cols: Sequence[str] = ("key",),
                   block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per key: record count, UTF-16 character total and values joined in log order.

    ``records`` holds ``key, partition, offset, ts, value`` with nulls already
    removed; redelivered copies may remain. Returns ``key, n_records, n_chars,
    reduced, ts`` where ts is the greatest record time.
    """
    segs = segment_totals(clustered_records(records, key_cols, block_size), key_cols)
    return segs.groupBy(*key_cols).agg(
        F.sum("n_records").cast("bigint").alias("n_records"),
        F.sum("n_chars").cast("bigint").alias("n_chars"),
        ordered_join("reduced", ["partition", BLOCK_COL]).alias("reduced"),
        F.max("ts").alias("ts"),
    )


def key_changelog(records: DataFrame, key_cols: Sequence[str] = ("key",),
                  block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """One update per record: the key's aggregates after that record.

    Returns ``key, partition, offset, ts, n_records, n_chars, reduced`` where
    ts is the greatest record time so far. Each segment computes its running
    values locally; the totals of all earlier segments of the key are joined
    in and prepended.
    """
    seg_cols = [*key_cols, "partition", BLOCK_COL]
    clustered = clustered_records(records, key_cols, block_size)

    local_w = Window.partitionBy(*seg_cols).orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = clustered.select(
        *seg_cols, "offset",
        F.count(F.lit(1)).over(local_w).alias("_n"),
        F.sum(utf16_length("value")).over(local_w).alias("_c"),
        F.array_join(F.collect_list("value").over(local_w), SEPARATOR).alias("_r"),
        F.max("ts").over(local_w).alias("_t"),
    )

    segs = segment_totals(clustered, key_cols)
    before_w = Window.partitionBy(*key_cols).orderBy("partition", BLOCK_COL).rowsBetween(Window.unboundedPreceding, -1)
    prefix = segs.select(
        *seg_cols,
        F.sum("n_records").over(before_w).alias("_pn"),
        F.sum("n_chars").over(before_w).alias("_pc"),
        F.array_join(F.collect_list("reduced").over(before_w), SEPARATOR).alias("_pr"),
        F.max("ts").over(before_w).alias("_pt"),
    )

    joined = local.join(prefix, seg_cols, "left")
    has_prefix = F.col("_pn").isNotNull()
    return joined.select(
        *key_cols, "partition", "offset",
        F.greatest("_t", "_pt").alias("ts"),
        (F.col("_n") + F.coalesce("_pn", F.lit(0))).cast("bigint").alias("n_records"),
        (F.col("_c") + F.coalesce("_pc", F.lit(0))).cast("bigint").alias("n_chars"),
        F.when(has_prefix, F.concat(F.col("_pr"), F.lit(SEPARATOR), F.col("_r")))
        .otherwise(F.col("_r")).alias("reduced"),
    )


def count_by_derived_key(records: DataFrame, derive: Callable[[Column], Column]) -> DataFrame:
    """Re-keys records by ``derive(key)`` and counts records and source keys.

    Two partial aggregations: per (derived key, key), then per derived key,
    so a hot key is pre-aggregated before any shuffle.
    """
    per_key = (records.withColumn("derived_key", derive(F.col("key")))
               .groupBy("derived_key", "key").agg(F.count(F.lit(1)).alias("_n")))
    return per_key.groupBy("derived_key").agg(
        F.sum("_n").cast("bigint").alias("n_records"),
        F.count(F.lit(1)).cast("bigint").alias("n_keys"),
    )


def latest_by_key(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str],
                  keep_cols: Sequence[str]) -> DataFrame:
    """The latest row per key, latest meaning greatest ``order_cols`` tuple.

    ``max_by`` aggregates partially on each map task, so a hot key costs one
    row per task in the shuffle. Redelivered copies need no dedupe: they
    carry the same order tuple and the same values.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in keep_cols]), F.struct(*[F.col(c) for c in order_cols]))
    agg = df.groupBy(*key_cols).agg(latest.alias("_latest"))
    return agg.select(*key_cols, *[F.col("_latest")[c].alias(c) for c in keep_cols])


def fold_by_key(records: DataFrame, initial: Callable[[], Any], step: Callable[[Any, Any], Any],
                result_type: str, key_col: str = "key", value_col: str = "value",
                order_cols: Sequence[str] = ("partition", "offset"),
                finish: Callable[[Any], Any] | None = None,
                merge: Callable[[Any, Any], Any] | None = None,
                block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Folds each key's values in log order with a user step function.

    ``initial()`` makes a fresh accumulator, ``step(acc, value)`` returns the
    next one and ``finish(acc)`` (default: identity) the result.

    Without ``merge`` the fold cannot be split, so each key runs in one
    task; records arrive sorted and are streamed through in Arrow batches,
    so memory holds one accumulator, never the key's records.

    With ``merge(earlier, later)`` (combining the accumulators of two
    consecutive stretches of a key's log) the key is folded per segment
    (one partition's records in one block of offsets) in parallel, and the
    segment accumulators are merged in log order; a hot key then spreads
    over as many tasks as it has segments. ``order_cols`` must then be
    ``(partition, offset)``.
    """
    ship_to_executors(records.sparkSession)
    done = finish or (lambda acc: acc)
    key_type = dict(records.dtypes)[key_col]
    if merge is None:
        ordered = records.repartition(key_col).sortWithinPartitions(key_col, *order_cols)
        return ordered.select(key_col, value_col).mapInPandas(
            _sequential_fold(key_col, value_col, initial, step, done),
            schema=f"`{key_col}` {key_type}, value {result_type}")

    seg_cols = [key_col, "partition", BLOCK_COL]
    segments = (with_block(records, "offset", block_size).repartition(*seg_cols)
                .sortWithinPartitions(*seg_cols, "offset")
                .select(*seg_cols, value_col)
                .mapInPandas(_segment_fold(key_col, value_col, initial, step),
                             schema=f"`{key_col}` {key_type}, partition int, {BLOCK_COL} bigint, acc binary"))
    merged = (segments.repartition(key_col).sortWithinPartitions(key_col, "partition", BLOCK_COL)
              .mapInPandas(_merge_folds(key_col, merge, done), schema=f"`{key_col}` {key_type}, value {result_type}"))
    return merged


def _sequential_fold(key_col, value_col, initial, step, done):
    def run(batches):
        started, current, acc = False, None, None
        for pdf in batches:
            keys_out, vals_out = [], []
            for k, v in zip(pdf[key_col].tolist(), pdf[value_col].tolist()):
                k = None if k != k else k  # a null among integer keys arrives as NaN
                if not started or k != current:
                    if started:
                        keys_out.append(current)
                        vals_out.append(done(acc))
                    started, current, acc = True, k, initial()
                acc = step(acc, v)
            if keys_out:
                yield pd.DataFrame({key_col: keys_out, "value": vals_out})
        if started:
            yield pd.DataFrame({key_col: [current], "value": [done(acc)]})
    return run


def _segment_fold(key_col, value_col, initial, step):
    """Folds each (key, partition, block) run of sorted rows; emits pickled accumulators."""
    def run(batches):
        current, acc = None, None
        for pdf in batches:
            out = []
            rows = zip(pdf[key_col].tolist(), pdf["partition"].tolist(), pdf[BLOCK_COL].tolist(),
                       pdf[value_col].tolist())
            for k, p, b, v in rows:
                seg = (k, p, b)
                if seg != current:
                    if current is not None:
                        out.append((*current, pickle.dumps(acc)))
                    current, acc = seg, initial()
                acc = step(acc, v)
            if out:
                yield pd.DataFrame(out, columns=[key_col, "partition", BLOCK_COL, "acc"])
        if current is not None:
            yield pd.DataFrame([(*current, pickle.dumps(acc))], columns=[key_col, "partition", BLOCK_COL, "acc"])
    return run


def _merge_folds(key_col, merge, done):
    """Merges a key's segment accumulators in (partition, block) order."""
    def run(batches):
        started, current, acc = False, None, None
        for pdf in batches:
            keys_out, vals_out = [], []
            for k, a in zip(pdf[key_col].tolist(), pdf["acc"].tolist()):
                seg_acc = pickle.loads(a)
                if not started or k != current:
                    if started:
                        keys_out.append(current)
                        vals_out.append(done(acc))
                    started, current, acc = True, k, seg_acc
                else:
                    acc = merge(acc, seg_acc)
            if keys_out:
                yield pd.DataFrame({key_col: keys_out, "value": vals_out})
        if started:
            yield pd.DataFrame({key_col: [current], "value": [done(acc)]})
    return run


def reduce_by_key(records: DataFrame, reducer: Callable[[Any, Any], Any], result_type: str = "string",
                  key_col: str = "key", value_col: str = "value",
                  order_cols: Sequence[str] = ("partition", "offset"), associative: bool = False) -> DataFrame:
    """Combines each key's values in log order, seeded by the first value.

    ``reducer(acc, value)`` returns the next accumulated value; like
    :func:`fold_by_key` it needs no merge function.

    With ``associative`` the reducer also combines the results of consecutive
    stretches of a key's log. Segments then run in parallel, and stretches of
    like length are combined first, so that a reducer whose result grows (a
    concatenation) copies each value a few times instead of once per later
    record. ``order_cols`` must then be ``(partition, offset)``.
    """
    if associative:
        def add(stretches, n, value):
            while stretches and stretches[-1][0] <= n:
                m, earlier = stretches.pop()
                n, value = n + m, reducer(earlier, value)
            stretches.append((n, value))
            return stretches

        def merge(earlier, later):
            for n, value in later:
                earlier = add(earlier, n, value)
            return earlier

        def total(stretches):
            value = stretches.pop()[1]
            while stretches:
                value = reducer(stretches.pop()[1], value)
            return value

        return fold_by_key(records, list, lambda stretches, v: add(stretches, 1, v), result_type, key_col, value_col,
                           order_cols, total, merge)

    def initial():
        return (False, None)

    def step(acc, v):
        return (True, v) if not acc[0] else (True, reducer(acc[1], v))

    def finish(acc):
        return acc[1]

    return fold_by_key(records, initial, step, result_type, key_col, value_col, order_cols, finish)
