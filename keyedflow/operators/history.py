"""The history of keyed rows: which state held from when until when."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.aggregates import latest_by_key
from keyedflow.operators.ordering import BLOCK_COL, running_max, with_block

DELETED = "deleted"


def version_history(records: DataFrame, state_cols: Sequence[str], span_us: int = 60_000_000) -> DataFrame:
    """One row per version of a key's state: ``key, valid_from, valid_to`` and the state.

    ``records`` holds ``key, ts, partition, offset``, a boolean ``deleted`` and ``state_cols``, with keys and times that aren't null; redelivered
    copies may remain. Of a key's records with one time, only the last by partition and offset counts. A version
    opens where the state differs from that of the record before, and ends when the next one opens or
    the key is deleted; ``valid_to`` is null while it holds.

    A key's time is cut into spans of ``span_us`` microseconds, so a key with very many records is handled by many tasks.
    """
    last = latest_by_key(records, ["key", "ts"], ["partition", "offset"], [DELETED, *state_cols])
    state = F.struct(DELETED, *[F.when(~F.col(DELETED), F.col(c)).alias(c) for c in state_cols])
    timed = with_block(last.select("key", F.unix_micros("ts").alias("_us"), F.struct(F.unix_micros("ts").alias("us"), state.alias("is")).alias("_now")),
                       "_us", span_us).repartition("key", BLOCK_COL)
    compared = running_max(timed, ["key"], "_us", "_now", "_before", include_current=False)
    changes = compared.where(~F.col("_now.is").eqNullSafe(F.col("_before.is"))).select("key", (-F.col("_us")).alias("_back"), "_now")
    # Read backwards, the change that follows has the greatest negated time so far.
    backwards = with_block(changes, "_back", span_us).repartition("key", BLOCK_COL)
    ended = running_max(backwards, ["key"], "_back", "_back", "_next", include_current=False)
    return ended.where(f"not _now.is.{DELETED}").select(
        "key", F.timestamp_micros(-F.col("_back")).alias("valid_from"), F.timestamp_micros(-F.col("_next")).alias("valid_to"),
        *[F.col("_now.is")[c].alias(c) for c in state_cols])
