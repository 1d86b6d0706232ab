"""Time windows over keyed records, with late-record handling.

Windows are aligned to the epoch and half open, ``[start, start + size)``.
A window is opened every ``advance`` ms: ``advance == size`` is tumbling,
``advance < size`` hopping and ``advance > size`` leaves gaps between
windows that hold no records.

Lateness follows the log: per topic partition, in offset order, the stream
time is the greatest record time so far, over all keys. A record is dropped
from a window whose end is at or before the stream time (no grace by
default). Stream time comes from :mod:`keyedflow.operators.ordering`, so a
large partition is processed in parallel blocks.

Sliding windows are anchored on records and session windows merge records
that are close in time; both are computed from small pre-aggregates so a
hot key does not end up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.functions.text import utf16_length
from keyedflow.operators.aggregates import ordered_join
from keyedflow.operators.ordering import BLOCK_COL, DEFAULT_BLOCK, cluster_by_block, floor_div, running_max, with_block

LOG_COLS = ("topic", "partition")


def with_stream_time(records: DataFrame, log_cols: Sequence[str] = LOG_COLS,
                     block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Adds ``ms`` (record time) and ``stream_ms`` (log's stream time so far).

    Also removes redelivered copies (same log and offset). Callers filter
    out records that must not advance time before calling this.
    """
    timed = records.withColumn("ms", F.unix_millis("ts"))
    clustered = cluster_by_block(timed, list(log_cols), "offset", block_size)
    totals = with_block(timed, "offset", block_size)
    return running_max(clustered, list(log_cols), "offset", "ms", "stream_ms", totals_from=totals).drop(BLOCK_COL)


def assign_windows(df: DataFrame, size_ms: int, advance_ms: int | None = None, ms_col: str = "ms") -> DataFrame:
    """One row per (record, window holding it) with ``window_start_ms``, ``window_end_ms``.

    Records in the gap after a window (``advance > size``) get no row.
    """
    advance = advance_ms or size_ms
    if size_ms <= 0 or advance <= 0:
        raise ValueError("window size and advance must be positive")
    ms = F.col(ms_col)
    last_start = ms - F.pmod(ms, F.lit(advance))
    n_candidates = -(-size_ms // advance)  # windows that can hold one instant
    if n_candidates == 1:
        out = df.withColumn("window_start_ms", last_start)
    else:
        out = df.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(n_candidates - 1)))) \
                .withColumn("window_start_ms", last_start - F.col("_k") * F.lit(advance)).drop("_k")
    out = out.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    return out.filter(ms < F.col("window_end_ms"))


def mark_late(windowed: DataFrame, grace_ms: int = 0) -> DataFrame:
    """Adds ``late``: the window closed (end + grace at or before stream time)."""
    return windowed.withColumn("late", (F.col("window_end_ms") + F.lit(grace_ms)) <= F.col("stream_ms"))


def windowed_records(records: DataFrame, size_ms: int, advance_ms: int | None = None,
                     grace_ms: int = 0, log_cols: Sequence[str] = LOG_COLS,
                     block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Distinct records with stream time, their windows and a ``late`` flag."""
    timed = with_stream_time(records, log_cols, block_size)
    return mark_late(assign_windows(timed, size_ms, advance_ms), grace_ms)


def _window_bounds():
    return [F.timestamp_millis("window_start_ms").alias("window_start"),
            F.timestamp_millis("window_end_ms").alias("window_end")]


def window_concat(kept: DataFrame, order_cols: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Per key and window: values joined with one space in log order."""
    agg = kept.groupBy("key", "window_start_ms", "window_end_ms").agg(
        ordered_join("value", list(order_cols)).alias("value"))
    return agg.select("key", *_window_bounds(), "value")


def window_corrections(windowed: DataFrame, order_cols: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Per key and window that lost late records: how many, the value without them and the value with them.

    ``windowed`` holds kept and late records with their ``late`` flag. ``live_value`` is null when all records were late.
    """
    values = windowed.withColumn("_kept", F.when(~F.col("late"), F.col("value")))
    agg = values.groupBy("key", "window_start_ms", "window_end_ms").agg(
        F.count_if("late").alias("n_late"), ordered_join("_kept", list(order_cols)).alias("live_value"),
        ordered_join("value", list(order_cols)).alias("value"))
    return agg.where("n_late > 0").select("key", *_window_bounds(), "n_late", "live_value", "value")


def window_count(kept: DataFrame) -> DataFrame:
    """Per key and window: record count and UTF-16 character total."""
    agg = kept.groupBy("key", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.sum(utf16_length("value")).cast("bigint").alias("n_chars"))
    return agg.select("key", *_window_bounds(), "n_records", "n_chars")


def window_changelog(kept: DataFrame, order_cols: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """One update per kept record: its window's values joined so far.

    A key's window spans a bounded stretch of time, so the window over
    (key, window) stays small even for a hot key.
    """
    w = Window.partitionBy("key", "window_start_ms").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return kept.select(
        "key", "partition", "offset", *_window_bounds(),
        F.array_join(F.collect_list("value").over(w), " ").alias("value"))


def session_windows(records: DataFrame, gap_ms: int) -> DataFrame:
    """Sessions per key: records closer than or exactly ``gap_ms`` join one session.

    Records are first summed into buckets of ``gap_ms`` per key. Any two
    records of one bucket are less than the gap apart, so a bucket never
    splits; a new session starts where a bucket's first record is more than
    the gap after the previous bucket's last one. The window that finds the
    boundaries runs over buckets, whose number per key is bounded by the
    time span, not by the number of records.
    """
    ms = F.unix_millis("ts")
    buckets = (records.withColumn("_ms", ms)
               .groupBy("key", floor_div("_ms", gap_ms).alias("_bucket"))
               .agg(F.min("_ms").alias("_first"), F.max("_ms").alias("_last"),
                    F.count(F.lit(1)).alias("_n"), F.sum(utf16_length("value")).alias("_c")))
    w = Window.partitionBy("key").orderBy("_bucket")
    starts = buckets.withColumn(
        "_new", F.when(F.col("_first") - F.lag("_last").over(w) <= F.lit(gap_ms), 0).otherwise(1))
    sessions = starts.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    agg = sessions.groupBy("key", "_session").agg(
        F.min("_first").alias("_start"), F.max("_last").alias("_end"),
        F.sum("_n").cast("bigint").alias("n_records"), F.sum("_c").cast("bigint").alias("n_chars"))
    return agg.select("key", F.timestamp_millis("_start").alias("session_start"),
                      F.timestamp_millis("_end").alias("session_end"), "n_records", "n_chars")


def sliding_windows(records: DataFrame, size_ms: int, span_ms: int | None = None) -> DataFrame:
    """Record-anchored windows, both ends inclusive, with their record counts.

    Each record at ``t`` anchors ``[t - size, t]`` and, when it holds a
    record, ``[t + 1, t + 1 + size]``. Equal windows are one row.

    Counting runs over time spans of ``span_ms`` per key: each record is
    also copied into the neighbouring span when it lies within the window
    size of the border, so every anchor sees all records its windows can
    hold. A hot key is split across spans instead of one task.
    """
    span = span_ms or max(3_600_000, 4 * (size_ms + 1))
    if span <= size_ms + 1:
        raise ValueError("span must exceed the window size")
    ms = F.unix_millis("ts")
    base = records.select("key", ms.alias("ms")).withColumn("_home", floor_div("ms", span))
    start_of_home = F.col("_home") * F.lit(span)
    # Home rows anchor windows; copies only provide context for a neighbour
    # span. One explode makes all of them from a single scan.
    near_next = start_of_home + F.lit(span) - F.col("ms") <= F.lit(size_ms)
    near_prev = F.col("ms") - start_of_home <= F.lit(size_ms + 1)
    copies = F.array(
        F.struct(F.col("_home").alias("s"), F.lit(True).alias("a")),
        F.when(near_next, F.struct((F.col("_home") + 1).alias("s"), F.lit(False).alias("a"))),
        F.when(near_prev, F.struct((F.col("_home") - 1).alias("s"), F.lit(False).alias("a"))))
    spans = base.select("key", "ms", F.explode(F.filter(copies, lambda c: c.isNotNull())).alias("_c")) \
        .select("key", "ms", F.col("_c.s").alias("_span"), F.col("_c.a").alias("_anchor"))

    w = Window.partitionBy("key", "_span").orderBy("ms")
    counted = spans.select(
        "key", "ms", "_anchor",
        F.count(F.lit(1)).over(w.rangeBetween(-size_ms, 0)).alias("_before"),
        F.count(F.lit(1)).over(w.rangeBetween(1, size_ms + 1)).alias("_after"),
    ).filter("_anchor")

    ending = counted.select("key", (F.col("ms") - size_ms).alias("_s"), F.col("ms").alias("_e"),
                            F.col("_before").alias("n_records"))
    starting = counted.filter(F.col("_after") > 0).select(
        "key", (F.col("ms") + 1).alias("_s"), (F.col("ms") + 1 + size_ms).alias("_e"),
        F.col("_after").alias("n_records"))
    windows = ending.unionByName(starting).distinct()  # equal windows carry equal counts
    return windows.select("key", F.timestamp_millis("_s").alias("window_start"),
                          F.timestamp_millis("_e").alias("window_end"),
                          F.col("n_records").cast("bigint").alias("n_records"))
