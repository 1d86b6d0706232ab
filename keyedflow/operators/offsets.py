"""Consumer-group offsets: log bounds, effective commits and lag.

A committed offset is the next offset a group would read. The latest
commit of a group and partition is the one with the greatest commit time
(ties: greater offset). It is valid when it lies between the partition's
first offset and its end (last offset plus one); otherwise the group starts
from the earliest record, as a consumer with ``auto.offset.reset=earliest``
would. Commits that a job saved itself carry a ``sequence`` number, which
counts before the time: clocks and copied commit tables can't overrule them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.ordering import range_numbers


def partition_bounds(records: DataFrame) -> DataFrame:
    """``topic, partition, start_offset, end_offset`` per topic partition.

    Redelivered copies do not change a minimum or maximum, so no dedupe is
    needed; the aggregate runs partially on each map task.
    """
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset"))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Latest commit per group, topic and partition; ``sequence`` may be missing."""
    order = F.struct(*[c for c in ("sequence", "commit_ts", "committed_offset") if c in commits.columns])
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", order).alias("latest_commit"))


def group_positions(bounds: DataFrame, commits: DataFrame) -> DataFrame:
    """Each group's start position in every partition of the topics it commits to.

    Returns ``group_id, topic, partition, start_offset, end_offset,
    committed_offset, position`` where ``committed_offset`` is the valid
    latest commit or null and ``position`` the first offset to read.
    """
    groups = commits.select("group_id", "topic").distinct()
    per_partition = groups.join(bounds, "topic")
    latest = latest_commits(commits)
    joined = per_partition.join(latest, ["group_id", "topic", "partition"], "left")
    c = F.col("latest_commit")
    valid = c.isNotNull() & (c >= F.col("start_offset")) & (c <= F.col("end_offset"))
    committed = F.when(valid, c)
    return joined.select(
        "group_id", "topic", "partition", "start_offset", "end_offset",
        committed.alias("committed_offset"),
        F.coalesce(committed, F.col("start_offset")).alias("position"))


def consumer_lag(positions: DataFrame) -> DataFrame:
    """Records not yet consumed per group and partition."""
    return positions.select(
        "group_id", "topic", "partition", "start_offset", "end_offset", "committed_offset",
        (F.col("end_offset") - F.col("position")).alias("lag"))


def uncommitted_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Per group, the records at or after its position; redelivered copies stay.

    ``positions`` has one row per group and partition, far fewer than
    records; the planner broadcasts it when its measured size allows.
    """
    pos = positions.select("group_id", "topic", F.col("partition").alias("_p"), "position")
    joined = records.join(pos, (records["topic"] == pos["topic"]) & (records["partition"] == pos["_p"])
                          & (records["offset"] >= pos["position"]))
    return joined.select("group_id", records["topic"], "partition", "offset", "ts", "key", "value")


def next_commits(consumed: DataFrame) -> DataFrame:
    """New committed offsets: greatest offset read plus one, per group and partition."""
    return consumed.groupBy("group_id", "topic", "partition").agg(
        (F.max("offset") + 1).alias("committed_offset"))


def placed_behind(rows: DataFrame, existing: DataFrame, order_cols: Sequence[str], n_partitions: int) -> DataFrame:
    """Gives keyed rows a ``partition``, ``offset`` and ``ts`` behind the ``existing`` records of their topic.

    Equal keys share a partition. Offsets continue after those of the partition, in order of ``order_cols``. All rows get one
    time, a millisecond after the newest existing record.
    """
    ends = existing.groupBy("partition").agg((F.max("offset") + 1).alias("_end"))
    newest = existing.agg(F.max(F.unix_millis("ts"))).first()[0]
    now = F.current_timestamp() if newest is None else F.timestamp_millis(F.lit(newest + 1))
    placed = rows.withColumn("partition", F.pmod(F.hash("key"), F.lit(n_partitions)).cast("int"))
    return range_numbers(placed, ["partition"], order_cols, "_seq").join(ends, "partition", "left").withColumns(
        {"offset": F.coalesce("_end", F.lit(0)) + F.col("_seq"), "ts": now}).drop("_end", "_seq")
