"""Skew-tolerant running aggregates over ordered groups.

A window function processes each group in a single task. To avoid skew, oversized groups are split into consecutive
slices. The window is evaluated per slice, and its results are merged with the aggregate of all preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstream.storage import materialize

SLICE_ROWS_SETTING = "spark.retailstream.sliceRows"
DEFAULT_SLICE_ROWS = 50_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results over two row ranges can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and sorted by ``order``. ``sliced`` holds hot-key rows and ``whole`` holds the rest."""

    key: str
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        census: DataFrame | None = None,
        joined_to: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Group ``df`` by ``key``. The ``order`` columns must be unique within each key.

        Hot keys are detected from row counts in ``census``, which defaults to ``df``. If ``df`` is expensive to
        compute, pass its raw source feed; this affects only the query plan, never the result.

        ``joined_to`` must have one row per key and is inner-joined to ``df``. Regular groups reuse the shuffle
        their windows already require, while the few hot keys use a broadcast join.
        """
        rows_per_slice = int(
            df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        hot_keys = _find_hot_keys(df if census is None else census, key, rows_per_slice)
        sliced = None
        if hot_keys:
            is_hot = F.col(key).isNotNull() & F.col(key).isin(
                [k for k in hot_keys if k is not None]
            )
            if None in hot_keys:
                is_hot |= F.col(key).isNull()
            hot_rows, df = df.where(is_hot), df.where(~is_hot)
            if joined_to is not None:
                hot_rows = hot_rows.join(F.broadcast(joined_to.where(is_hot)), key)
            sliced = _assign_slices(hot_rows, [key, *order], rows_per_slice)
        return cls(
            key, order, df if joined_to is None else df.join(joined_to, key), sliced
        )

    def preceding(self, **columns: RunningAggregate) -> "OrderedGroups":
        """Add aggregates over the preceding rows in each group. The first row gets null."""
        return self._scan(columns, F.asc)

    def following(self, **columns: RunningAggregate) -> "OrderedGroups":
        """Add aggregates over the following rows in each group. The last row gets null."""
        return self._scan(columns, F.desc)

    def where(self, condition: Column) -> "OrderedGroups":
        return self._each(lambda df: df.where(condition))

    def with_columns(self, columns: dict[str, Column]) -> "OrderedGroups":
        return self._each(lambda df: df.withColumns(columns))

    def rows(self) -> DataFrame:
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop("_slice"))
        )

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        return replace(
            self,
            whole=transform(self.whole),
            sliced=None if self.sliced is None else transform(self.sliced),
        )

    def _scan(
        self, columns: dict[str, RunningAggregate], direction: Callable[[str], Column]
    ) -> "OrderedGroups":
        order = [direction(name) for name in self.order]
        whole = _aggregate_preceding_rows(self.whole, [self.key], order, columns)
        if self.sliced is None:
            return replace(self, whole=whole)

        carry_aggs = {f"_carried_{name}": agg for name, agg in columns.items()}
        slice_partials = self.sliced.groupBy(
            F.col(self.key).alias("_key"), F.col("_slice").alias("_slice_no")
        ).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in carry_aggs.items())
        )
        prefix_aggs = {
            name: replace(agg, value=F.col(name)) for name, agg in carry_aggs.items()
        }
        slice_prefixes = _aggregate_preceding_rows(
            slice_partials, ["_key"], [direction("_slice_no")], prefix_aggs
        )
        join_condition = F.col(self.key).eqNullSafe(F.col("_key")) & (
            F.col("_slice") == F.col("_slice_no")
        )
        merged_cols = {
            name: agg.merge(F.col(f"_carried_{name}"), F.col(name))
            for name, agg in columns.items()
        }
        sliced = (
            _aggregate_preceding_rows(self.sliced, [self.key, "_slice"], order, columns)
            .join(slice_prefixes, join_condition)
            .withColumns(merged_cols)
            .drop(*slice_prefixes.columns)
        )
        return replace(self, whole=whole, sliced=sliced)


def _assign_slices(df: DataFrame, order: list[str], rows_per_slice: int) -> DataFrame:
    """Add a ``_slice`` ID that increases with ``order``, with at most ``rows_per_slice`` rows in each slice.

    The IDs depend on Spark's range partition boundaries, so the result is materialized to keep them stable.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    slice_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(rows_per_slice)
    )
    return materialize(sorted_rows.withColumn("_slice", slice_id))


def _aggregate_preceding_rows(
    df: DataFrame,
    partition_cols: list[str],
    order: list[Column],
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: agg.aggregate(agg.value).over(window) for name, agg in columns.items()}
    )


def _find_hot_keys(census: DataFrame, key: str, rows_per_slice: int) -> list:
    """Return keys whose row count exceeds both ``rows_per_slice`` and half the average shuffle partition size.

    The result is bounded: the number of such keys is always less than twice the number of shuffle partitions.
    """
    max_hot_keys = 2 * int(census.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = (
        census.groupBy(key)
        .count()
        .where(F.col("count") > rows_per_slice)
        .orderBy(F.desc("count"))
        .take(max_hot_keys)
    )
    if not candidates:
        return []
    skew_threshold = census.count() / max_hot_keys
    return [value for value, count in candidates if count > skew_threshold]
