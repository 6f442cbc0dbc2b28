"""Column and row helpers that sheets and reports need: selection by name or position,
swapping, stacking differently shaped sheets, descending sorts and top-k reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _name(df: DataFrame, ref: str | int) -> str:
    return df.columns[ref] if isinstance(ref, int) else ref


def select_as(df: DataFrame, mapping: Mapping[str | int, str]) -> DataFrame:
    """Select columns by name or 0-based position and rename them, in mapping order."""
    return df.select(*[F.col(_name(df, ref)).alias(new) for ref, new in mapping.items()])


def drop_columns(df: DataFrame, refs: Sequence[str | int]) -> DataFrame:
    """Drop columns given by name or 0-based position."""
    return df.drop(*[_name(df, r) for r in refs])


def swap_columns(df: DataFrame, a: str | int, b: str | int) -> DataFrame:
    """Exchange the positions of two columns."""
    cols = list(df.columns)
    i, j = cols.index(_name(df, a)), cols.index(_name(df, b))
    cols[i], cols[j] = cols[j], cols[i]
    return df.select(*cols)


def stack(frames: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name; a column missing from one table is null there."""
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), frames)


def sort_desc(df: DataFrame, col: str, ties: Sequence[str] = ()) -> DataFrame:
    """Descending sort with nulls last; explicit tie-break columns make the order total."""
    return df.orderBy(F.col(col).desc_nulls_last(), *[F.col(t).asc() for t in ties])


def top_k(df: DataFrame, col: str, k: int, ties: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the greatest ``col`` (ties by ``ties``); planned as a per-task
    top-k merged once, never a full sort."""
    return sort_desc(df, col, ties).limit(k)


def count_once(df: DataFrame, value: str, keys: Sequence[str], position: str, name: str) -> DataFrame:
    """Keep ``value`` on the row with the smallest ``position`` among rows equal in ``keys``
    and put 0 on every later row. The first position per key is an aggregate joined back,
    so a key shared by a great many rows is never sorted in one task."""
    firsts = df.groupBy(*keys).agg(F.min(position).alias("_first_pos"))
    return (
        df.join(firsts, list(keys), "left")
        .withColumn(name, F.when(F.col(position) == F.col("_first_pos"), F.col(value)).otherwise(F.lit(0)))
        .drop("_first_pos")
    )


def greatest_rows(df: DataFrame, keys: str | Sequence[str], value: Column, ties: Sequence[Column] = ()) -> DataFrame:
    """One whole row per value of ``keys``: that with the greatest ``value``, a number, date or time,
    and among equal ones the first in the order of ``ties``. Rows without a value come last.

    The greatest values are found by a hash aggregate, which sorts nothing and needs one small row
    per key and task. Only the rows that hold them are ordered, and each task keeps one of those
    per key before they are shuffled.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    valued = df.withColumn("value_", value)
    top = valued.groupBy(*[F.col(k).alias(f"{k}_") for k in keys]).agg(F.max("value_").alias("top_"))
    same = [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys]
    holds = reduce(Column.__and__, same, F.col("value_").eqNullSafe(F.col("top_")))
    in_order = Window.partitionBy(*keys).orderBy(*(ties or [F.lit(0)]))
    return valued.join(top, holds).withColumn("place_", F.row_number().over(in_order)).where("place_ = 1").select(df.columns)
