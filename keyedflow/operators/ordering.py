"""Running values in log order, computed in parallel.

A topic partition is one ordered log. Per-record values that depend on all
earlier records of the partition (the stream time, a sequence number) are
naturally a window over the whole partition, which would put a whole
partition, however large, into one task. Here the log is cut into blocks of
consecutive offsets instead:

1. each block computes its local running value with a window over the block;
2. a small table of one row per block gets the value of all earlier blocks
   through a window over blocks;
3. the two are joined on the block and combined.

Blocks are independent tasks, so a hot partition spreads over many tasks,
and the exchange that clusters records by block also serves the join: only
the small per-block table moves a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.session import checkpoint_root

DEFAULT_BLOCK = 1 << 20
BLOCK_COL = "_block"


def with_block(df: DataFrame, order_col: str = "offset", block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Adds the block number of each record's position in the log."""
    pos = F.col(order_col)
    return df.withColumn(BLOCK_COL, floor_div(pos, block_size))


def floor_div(value, divisor: int):
    """Integer floor division, exact for any long (no detour through double).

    The numerator is first rounded down to a multiple of the divisor, so
    the integral division that follows has nothing to truncate, also for
    negative values.
    """
    v = F.col(value) if isinstance(value, str) else value
    d = F.lit(divisor)
    return F.call_function("div", v - F.pmod(v, d), d)


def cluster_by_block(df: DataFrame, group_cols: Sequence[str], order_col: str = "offset",
                     block_size: int = DEFAULT_BLOCK, dedupe: bool = True) -> DataFrame:
    """Clusters records by (log, block), after keeping one row per record.

    Copies are equal in every column, so a distinct over the row keeps one.
    It runs before the clustering exchange so that copies collapse map-side
    (partial aggregation): however many copies one record has, they never
    pile up in one task.
    """
    d = df.distinct() if dedupe else df
    return with_block(d, order_col, block_size).repartition(*group_cols, BLOCK_COL)


def running_max(df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str,
                out_col: str, include_current: bool = True, totals_from: DataFrame | None = None) -> DataFrame:
    """Greatest ``value_col`` up to each row of a log, in ``order_col`` order.

    ``df`` must carry the block column (see :func:`cluster_by_block`). With
    ``include_current=False`` the current row is left out, giving the
    greatest value of strictly earlier rows (null for the first row).

    ``totals_from`` may give the same records before clustering (with the
    block column): a maximum ignores copies, so the per-block maxima can
    then be aggregated map-side from a narrow scan instead of from the
    clustered rows.
    """
    upper = Window.currentRow if include_current else -1
    local_w = Window.partitionBy(*group_cols, BLOCK_COL).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, upper)
    local = df.withColumn("_local_max", F.max(value_col).over(local_w))

    source = totals_from if totals_from is not None else df
    blocks = source.groupBy(*group_cols, BLOCK_COL).agg(F.max(value_col).alias("_block_max"))
    before_w = Window.partitionBy(*group_cols).orderBy(BLOCK_COL).rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select(*group_cols, BLOCK_COL, F.max("_block_max").over(before_w).alias("_before_max"))

    joined = local.join(prefix, [*group_cols, BLOCK_COL], "left")
    return joined.withColumn(out_col, F.greatest("_local_max", "_before_max")).drop("_local_max", "_before_max")


def sequence_numbers(df: DataFrame, group_cols: Sequence[str], order_col: str, out_col: str,
                     block_cols: Sequence[str] = (BLOCK_COL,)) -> DataFrame:
    """Numbers the rows of each group 0, 1, 2, ... in (``block_cols``, ``order_col``) order.

    ``df`` must carry the block columns; blocks are ordered by them, rows
    within a block by ``order_col``. Works like :func:`running_max` with a
    count: the local row number plus the number of rows in earlier blocks.
    A composite block (for example a file name and a block of its line
    numbers) numbers rows in file order, then line order.
    """
    blocks_by = list(block_cols)
    local_w = Window.partitionBy(*group_cols, *blocks_by).orderBy(order_col)
    local = df.withColumn("_local_n", F.row_number().over(local_w) - 1)

    blocks = df.groupBy(*group_cols, *blocks_by).agg(F.count(F.lit(1)).alias("_block_n"))
    before_w = Window.partitionBy(*group_cols).orderBy(*blocks_by).rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select(*group_cols, *blocks_by,
                           F.coalesce(F.sum("_block_n").over(before_w), F.lit(0)).alias("_before_n"))

    joined = local.join(prefix, [*group_cols, *blocks_by], "left")
    return joined.withColumn(out_col, (F.col("_local_n") + F.col("_before_n")).cast("bigint")).drop(
        "_local_n", "_before_n")


def range_numbers(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], out_col: str,
                  size_col: str | None = None) -> DataFrame:
    """Numbers the rows of each group 0, 1, 2, ... in any order; ``size_col``, if given, gets the group's size.

    For orders that no block number follows. Rows are dealt to tasks by range, so a large group
    is numbered by many tasks, and a small table of one row per group and range holds how many rows come
    earlier. The numbered rows are checkpointed, because a range depends on a sample of the rows. Groups must not be null;
    rows that are equal in ``order_cols`` get numbers in no fixed order.
    """
    checkpoint_root(df.sparkSession)
    rows = (df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(*group_cols, *order_cols)
            .withColumn("_row", F.monotonically_increasing_id())  # the task's number in the upper bits
            .withColumn("_range", F.shiftright("_row", 33)).checkpoint())
    ranges = rows.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_start"))
    group_w = Window.partitionBy(*group_cols)
    shifts = ranges.select(
        *group_cols, "_range", F.sum("_n").over(group_w).alias("_size"),
        (F.sum("_n").over(group_w.orderBy("_range")) - F.col("_n") - F.col("_start")).alias("_shift"))
    numbered = rows.join(shifts, [*group_cols, "_range"]).withColumn(out_col, F.col("_row") + F.col("_shift"))
    if size_col:
        numbered = numbered.withColumn(size_col, F.col("_size"))
    return numbered.drop("_row", "_range", "_size", "_shift")
