"""Stateless record operators: branch, filter, map, flat-map, merge, peek.

Each takes and returns a DataFrame (batch or streaming) and keeps the
record's ``ts``, ``partition`` and ``offset`` unless stated. Predicates,
mappers and generators are functions from ``Column``s to a ``Column``, so
Catalyst sees through them; :func:`python_mapper` wraps plain Python
functions in an Arrow-batched pandas UDF where no column expression fits.

Null handling follows SQL: a predicate that is null for a record counts as
not matching, so such records land in the default branch or are filtered
out instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from keyedflow.session import ship_to_executors

Predicate = Callable[[Column, Column], Column]
Mapper = Callable[[Column, Column], tuple[Column, Column]]

BRANCH_COL = "branch"


def branch_labels(df: DataFrame, branches: Sequence[tuple[str, Predicate]], default: str,
                  prefix: str = "", key: str = "key", value: str = "value") -> DataFrame:
    """Adds the name of the first branch whose predicate holds, else ``default``.

    A null predicate result does not match, so the record falls through.
    """
    label = None
    for name, pred in branches:
        cond = pred(F.col(key), F.col(value))  # a null condition is not taken
        label = F.when(cond, F.lit(prefix + name)) if label is None else label.when(cond, F.lit(prefix + name))
    label = F.lit(prefix + default) if label is None else label.otherwise(F.lit(prefix + default))
    return df.withColumn(BRANCH_COL, label)


def split_branches(labelled: DataFrame, names: Sequence[str]) -> dict[str, DataFrame]:
    """One DataFrame per branch name, from a labelled DataFrame."""
    return {n: labelled.filter(F.col(BRANCH_COL) == n).drop(BRANCH_COL) for n in names}


def filter_records(df: DataFrame, pred: Predicate, key: str = "key", value: str = "value") -> DataFrame:
    """Keeps records whose predicate is true (null counts as false).

    The predicate is applied as is, so a simple one reaches the Parquet scan.
    """
    return df.filter(pred(F.col(key), F.col(value)))


def map_records(df: DataFrame, mapper: Mapper, key: str = "key", value: str = "value") -> DataFrame:
    """Rewrites key and value together; both expressions see the old record."""
    new_key, new_value = mapper(F.col(key), F.col(value))
    return df.withColumns({key: new_key, value: new_value})


def map_values(df: DataFrame, fn: Callable[[Column], Column], value: str = "value") -> DataFrame:
    """Rewrites the value only."""
    return df.withColumn(value, fn(F.col(value)))


def flat_map(df: DataFrame, generator: Callable[[Column, Column], Sequence[tuple[Column, Column]]],
             key: str = "key", value: str = "value", pos: str = "pos") -> DataFrame:
    """Emits zero or more records per input, numbered by ``pos`` in emission order.

    ``generator`` returns a fixed list of (key, value) expressions.
    """
    outs = generator(F.col(key), F.col(value))
    others = [c for c in df.columns if c not in (key, value)]
    if not outs:
        # a generator that emits nothing yields no records
        return df.filter(F.lit(False)).withColumn(pos, F.lit(0))
    items = F.array(*[F.struct(k.alias("k"), v.alias("v")) for k, v in outs])
    exploded = df.select(*others, F.posexplode(items).alias(pos, "_kv"))
    return exploded.select(*others, F.col(pos).cast("int").alias(pos),
                           F.col("_kv.k").alias(key), F.col("_kv.v").alias(value))


def merge(*streams: DataFrame) -> DataFrame:
    """Unions streams by column name, keeping duplicates."""
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def peek(df: DataFrame, name: str | Observation, **metrics: Column) -> DataFrame:
    """Passes records on unchanged while reporting metrics per batch.

    Uses ``DataFrame.observe``: the metrics are computed by the same pass
    that produces the output, so nothing is read or emitted twice. With no
    metrics given, the record count is reported as ``records``. On a stream
    the metrics appear under ``name`` in each batch's progress; on a batch
    DataFrame pass an ``Observation`` (or use :func:`peek_observed`) and
    read it after the action.
    """
    exprs = metrics or {"records": F.count(F.lit(1))}
    return df.observe(name, *[e.alias(k) for k, e in exprs.items()])


def peek_observed(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Batch form of :func:`peek`: the DataFrame and the ``Observation`` to read."""
    observation = Observation(name)
    return peek(df, observation, **metrics), observation


def foreach_record(df: DataFrame, action: Callable[[object, object], None],
                   key: str = "key", value: str = "value") -> None:
    """Runs ``action(key, value)`` once per record on the executors.

    A retried task runs its actions again, so actions should be idempotent.
    """
    ship_to_executors(df.sparkSession)

    def run(rows):
        for row in rows:
            action(row[key], row[value])

    df.select(key, value).foreachPartition(run)


def python_mapper(fn: Callable[[object], object], return_type: str = "string"):
    """Wraps a per-value Python function as an Arrow-batched pandas UDF."""
    ship_to_executors()

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else fn(v))

    return apply


def python_predicate(fn: Callable[[object, object], bool]):
    """Wraps a Python (key, value) predicate as an Arrow-batched pandas UDF."""
    ship_to_executors()

    @F.pandas_udf("boolean")
    def apply(keys: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series([bool(fn(k, v)) for k, v in zip(keys, values)], dtype="boolean")

    return apply
