"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than space, tab and the line breaks.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fold(doc_id: Column, parts: int = 5) -> Column:
    """The part of a document in a split by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(values: Column, start: int, combine: Callable[[Column, Column], Column]) -> Column:
    first = F.array(F.lit(start).cast("long"))
    return F.aggregate(values, first, lambda acc, v: F.concat(acc, F.array(combine(F.element_at(acc, -1), v))))


def _in_blocks(values: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of every stretch of about the square root of an array's length; ``values`` must be bound."""
    width = F.ceil(F.sqrt(F.size(values))).cast("int")
    return F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / width).cast("int")), lambda b: bind(F.slice(values, b * width + 1, width), use))


def _all_before(values: Column, start: int, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of a long array, all those before it combined, from ``start`` on.

    Works in blocks, so an array of n elements costs n ** 1.5 copies instead of n ** 2.
    """

    def joined(blocks: Column) -> Column:
        ends = _running(F.transform(blocks, lambda x: F.element_at(x, -1)), start, combine)
        return F.flatten(F.zip_with(
            blocks, F.slice(ends, F.lit(1), F.size(blocks)),
            lambda inner, earlier: F.transform(F.slice(inner, F.lit(1), F.size(inner) - 1), lambda x: combine(x, earlier))))

    return bind(values, lambda vals: F.when(
        F.size(vals) > 0, bind(_in_blocks(vals, lambda part: _running(part, start, combine)), joined)).otherwise(F.array().cast("array<long>")))


def sums_before(values: Column) -> Column:
    """For each element of a long array, the sum of the elements before it."""
    return _all_before(values, 0, lambda a, b: a + b)


def greatest_before(values: Column) -> Column:
    """For each element of an array of long integers from 0 on, the greatest of the elements before it; -1 for the first."""
    return _all_before(values, -1, F.greatest)


def cut_out(text: Column, spans: Column) -> Column:
    """The pieces of a text at sorted spans (start, end) that don't overlap.

    Finding a character takes a walk from the text's start, so pieces are cut from blocks of neighbouring ones.
    """

    def block(part: Column) -> Column:
        first = part[0]["start"]
        return bind(F.substring(text, (first + 1).cast("int"), (F.element_at(part, -1)["end"] - first).cast("int")), lambda near: F.transform(
            part, lambda s: F.substring(near, (s["start"] - first + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))

    return bind(spans, lambda found: F.when(F.size(found) > 0, F.flatten(_in_blocks(found, block))).otherwise(F.array().cast("array<string>")))
