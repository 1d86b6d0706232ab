"""Time-bounded equi-joins of two keyed record streams.

Two records match when their keys are equal and their times differ by at
most ``bound_ms`` (both ends inclusive). Every qualifying pair is emitted.

In batch, comparing all records of a key would be quadratic for a hot key,
so both sides are cut into time buckets of the bound's width. A match is
always in the same or a neighbouring bucket, so the right side is copied
into its three candidate buckets and joined on ``(key, bucket)``; each pair
is found exactly once, because the left record has exactly one bucket.
One left outer join gives the pairs and the unmatched left records; the outer
form adds an anti-join of the right records with the left ones' times. No
clustering is asked for before the joins, so adaptive execution can cut a hot
bucket into pieces.

:func:`table_join` has no bound: it treats the right stream as a table and looks
up what a key held at the left record's time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.text import format_joined
from keyedflow.operators.ordering import cluster_by_block, floor_div, running_max

SIDE_COLS = ("partition", "offset", "ts", "key", "value")


def _side(df: DataFrame, prefix: str, bound_ms: int, spread: bool, cols: tuple[str, ...] = SIDE_COLS) -> DataFrame:
    """One side with its time buckets, redelivered copies removed.

    With ``spread`` each record is copied into the buckets a partner can be
    in (its own and both neighbours). The distinct aggregates map-side, so a
    record with very many copies cannot overload one task.
    """
    present = df.filter(F.col("key").isNotNull() & F.col("ts").isNotNull())
    out = present.select(*[F.col(c).alias(prefix + c) for c in cols], F.unix_millis("ts").alias(prefix + "ms")).distinct()
    ms = F.col(prefix + "ms")
    bucket = floor_div(ms, bound_ms) if bound_ms > 0 else ms
    if spread and bound_ms > 0:
        bucket = F.explode(F.array(bucket - 1, bucket, bucket + 1))
    return out.withColumn(prefix + "bucket", bucket)


def _match(bound_ms: int) -> Column:
    return ((F.col("l_key") == F.col("r_key")) & (F.col("l_bucket") == F.col("r_bucket"))
            & (F.abs(F.col("l_ms") - F.col("r_ms")) <= F.lit(bound_ms)))


def _joined(rows: DataFrame, *first: Column) -> DataFrame:
    """The output layout: both values as text, the greater time and both positions; a missing side is null."""
    return rows.select(
        *first, F.coalesce("l_key", "r_key").alias("key"), format_joined("l_value", "r_value").alias("value"),
        F.greatest("l_ts", "r_ts").alias("ts"),
        F.col("l_partition").alias("left_partition"), F.col("l_offset").alias("left_offset"),
        F.col("r_partition").alias("right_partition"), F.col("r_offset").alias("right_offset"))


def _with_left(left: DataFrame, right: DataFrame, bound_ms: int, how: str) -> DataFrame:
    if bound_ms < 0:
        raise ValueError("bound must not be negative")
    return _side(left, "l_", bound_ms, spread=False).join(_side(right, "r_", bound_ms, spread=True), _match(bound_ms), how)


def _right_only(left: DataFrame, right: DataFrame, bound_ms: int) -> DataFrame:
    """Right records without a partner, with empty left columns. Of the left side only keys and times are needed."""
    times = _side(left, "l_", bound_ms, spread=True, cols=("key",))
    alone = _side(right, "r_", bound_ms, spread=False).join(times, _match(bound_ms), "left_anti")
    return alone.withColumns({f"l_{c}": F.lit(None).cast(left.schema[c].dataType) for c in SIDE_COLS})


def windowed_join(left: DataFrame, right: DataFrame, bound_ms: int, how: str = "inner") -> DataFrame:
    """Inner, left or outer time-bounded join of two record streams.

    ``left`` and ``right`` hold records (``partition, offset, ts, key, value``) without null values; redelivered copies may
    remain. Returns ``key, value, ts, left_partition, left_offset, right_partition, right_offset``.
    """
    if how not in ("inner", "left", "outer"):
        raise ValueError(f"unknown join type {how!r}")
    joined = _joined(_with_left(left, right, bound_ms, "inner" if how == "inner" else "left"))
    return joined.unionByName(_joined(_right_only(left, right, bound_ms))) if how == "outer" else joined


def all_join_types(left: DataFrame, right: DataFrame, bound_ms: int) -> DataFrame:
    """Inner, left and outer results at once, tagged by ``join_type``.

    Every row of the one join is repeated for the join types it belongs to.
    """
    def types(*names: str) -> Column:
        return F.array(*map(F.lit, names))

    kinds = F.when(F.col("r_key").isNull(), types("left", "outer")).otherwise(types("inner", "left", "outer"))
    return _joined(_with_left(left, right, bound_ms, "left"), F.explode(kinds).alias("join_type")) \
        .unionByName(_joined(_right_only(left, right, bound_ms), F.lit("outer").alias("join_type")))


def table_join(left: DataFrame, right: DataFrame, span_ms: int = 10_000) -> DataFrame:
    """Every left record with the right record that was its key's newest one at that time.

    Both sides hold ``partition, offset, ts, key, value`` with keys that aren't null; redelivered copies may remain. The newest
    right record is that with the greatest time up to the left one's, then partition, then offset, however old it is.
    A right record with a null value deletes its key, so nothing matches. Adds ``right_ts, right_partition, right_offset, right_value``.

    Both sides are read as one log per key in order of time. It is cut into spans of ``span_ms``, so a hot key
    is handled by many tasks; each span starts from the newest right record of all spans before it.
    """
    log = left.select(*SIDE_COLS, F.lit(True).alias("_left")).union(right.select(*SIDE_COLS, F.lit(False).alias("_left")))
    held = F.struct("ts", "partition", "offset", "value")
    clustered = cluster_by_block(log.withColumn("_ms", F.unix_millis("ts")), ["key"], "_ms", span_ms)
    # At equal times the right record comes first, so that the left one sees it.
    ordered = clustered.withColumns({"_at": F.struct("ts", "_left"), "_right": F.when(~F.col("_left"), held)})
    matched = running_max(ordered, ["key"], "_at", "_right", "_match").where("_left")
    match = F.when(F.col("_match.value").isNotNull(), F.col("_match"))
    return matched.select(*SIDE_COLS, *[match[c].alias(f"right_{c}") for c in ("ts", "partition", "offset", "value")])
