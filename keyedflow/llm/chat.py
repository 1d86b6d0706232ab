"""Rendering conversations once per participant, for training on every speaker's side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.columns import bind, sums_before

#: Speakers whose turns set the scene: shown in every perspective, never spoken for.
NARRATORS = ("system",)
#: Turns rendered together; a longer conversation continues in further parts.
PART_TURNS = 64


def perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """For every participant, the dialogue with that speaker as assistant and the others as named users.

    ``turns`` has conv_id, turn, role (the speaker) and text. The result has, per conversation,
    speaker and part: ``text``, ``mask`` (the [start, end) code points of the speaker's own words,
    ends included, which a model learns), ``n_turns`` and ``n_learned``.

    Repeated rows count once. Different rows of one turn follow each other by speaker and text.
    A null speaker is called ``unknown``; a null text is empty; null turns come first. Conversations with
    narrators only give no rows.
    """
    clean = turns.select(
        "conv_id", F.coalesce("turn", F.lit(-1).cast("long")).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("speaker"), F.coalesce("text", F.lit("")).alias("said"),
    ).distinct()
    at_turn = Window.partitionBy("conv_id", "turn").orderBy("speaker", "said")
    parts = (
        clean.withColumn("__again", F.floor((F.row_number().over(at_turn) - 1) / part_turns))
        .groupBy("conv_id", F.floor(F.col("turn") / part_turns).alias("__span"), "__again")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "speaker", "said"))).alias("__turns"))
    )
    speakers = clean.where(~F.col("speaker").isin(*NARRATORS)).select("conv_id", "speaker").distinct()

    def header(t: Column) -> Column:
        return F.when(t["speaker"] == F.col("speaker"), F.lit("<|assistant|>\n")).when(
            t["speaker"].isin(*NARRATORS), F.concat(F.lit("<|"), t["speaker"], F.lit("|>\n")),
        ).otherwise(F.concat(F.lit("<|user name="), t["speaker"], F.lit("|>\n")))

    segments = F.transform("__turns", lambda t: F.struct(
        header(t).alias("head"), F.concat(t["said"], F.lit("<|end|>\n")).alias("body"),
        (t["speaker"] == F.col("speaker")).alias("own")))

    def masks(segs: Column) -> Column:
        sizes = F.transform(segs, lambda s: (F.length(s["head"]) + F.length(s["body"])).cast("long"))
        spans = F.zip_with(segs, sums_before(sizes), lambda s, at: F.when(s["own"], F.struct(
            (at + F.length(s["head"])).alias("start"), (at + F.length(s["head"]) + F.length(s["body"]) - 1).alias("end"))))
        return F.filter(spans, lambda s: s.isNotNull())

    return (
        parts.join(speakers, "conv_id")
        .withColumn("__segments", segments)
        .select(
            "conv_id", "speaker",
            (F.dense_rank().over(Window.partitionBy("conv_id", "speaker").orderBy("__span", "__again")) - 1).cast("long").alias("part"),
            F.array_join(F.transform("__segments", lambda s: F.concat(s["head"], s["body"])), "").alias("text"),
            bind(F.col("__segments"), masks).alias("mask"),
            F.size("__turns").cast("long").alias("n_turns"),
            F.size(F.filter("__segments", lambda s: s["own"])).cast("long").alias("n_learned"))
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered once per participant, with the mask of the words to learn."""
    return perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))
