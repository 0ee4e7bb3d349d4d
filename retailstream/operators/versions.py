"""Deduplicate records by key.

Feeds have at-least-once delivery. Facts keep the first delivered record; dimensions keep the latest as their current
state. Spark plans both as a partial group limit: each task keeps one row per key *before* the shuffle, so a reducer
receives at most one row per key from each task, regardless of the number of duplicates.
"""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_delivery_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that sort ``df`` in delivery order."""
    return ["seq", "element_no"] if "element_no" in df.columns else ["seq"]


def first_per_key(
    df: DataFrame, *key_cols: str, order: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key, sorted by ``order`` (delivery order by default)."""
    return _deduplicate_by_key(
        df, key_cols, [F.asc(name) for name in order or get_delivery_order_columns(df)]
    )


def last_per_key(df: DataFrame, *key_cols: str, order: Sequence[str] = ()) -> DataFrame:
    """Return the last row per key, sorted by ``order`` (delivery order by default)."""
    return _deduplicate_by_key(
        df, key_cols, [F.desc(name) for name in order or get_delivery_order_columns(df)]
    )


def sum_per_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Group by ``key_cols`` and sum all remaining columns."""
    return df.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in key_cols)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order: list[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")
