"""Many-to-one joins that tolerate heavily skewed join keys on the fact side."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstream.functions.times import MICROS_PER_SECOND, to_epoch_micros
from retailstream.operators.ordered import OrderedGroups, running_max, running_min
from retailstream.operators.versions import get_delivery_order_columns, union_all

MAX_BROADCAST_ROWS = 1_000_000
"""Maximum row count for an explicit broadcast, assuming narrow rows (a key and one or two numbers)."""


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    dimension_rows: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one row per ``key``.

    A narrow dimension is broadcast if ``dimension_rows`` is given and small enough. Otherwise Spark picks the
    strategy by measured size, and in a shuffle join adaptive query execution (AQE) splits skewed partitions. AQE only
    does so when both sides come directly from a shuffle, but a dimension just aggregated by key is already
    partitioned. Wrapping its key in an identity expression hides that partitioning and forces the shuffle.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    if dimension_rows is not None and dimension_rows <= MAX_BROADCAST_ROWS:
        return facts.join(F.broadcast(dimension), join_keys, how)
    return facts.join(
        dimension.withColumns({name: F.greatest(name, name) for name in join_keys}),
        join_keys,
        how,
    )


def filter_by_keys(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that semi-joins its input to ``keys`` on all key columns.

    The keys are counted eagerly. A range filter on their first column is pushed down to the scan, and a small key
    set is broadcast to avoid a shuffle.
    """
    leading_key = F.col(keys.columns[0])
    num_keys, min_key, max_key = keys.agg(
        F.count("*"), F.min(leading_key), F.max(leading_key)
    ).first()
    lookup_keys = keys if num_keys <= MAX_BROADCAST_ROWS else keys.distinct()

    def apply_filter(df: DataFrame) -> DataFrame:
        in_range = df.where(leading_key.between(F.lit(min_key), F.lit(max_key)))
        return join_dimension(
            in_range, lookup_keys, keys.columns, "left_semi", dimension_rows=num_keys
        ).select(*df.columns)

    return apply_filter


def join_first_match(
    left: DataFrame, right: DataFrame, key: str, tolerance_seconds: int
) -> DataFrame:
    """Add the struct ``partner``: the first-delivered ``right`` row with the same key, or null if there is none.

    Rows match only if they arrived within ``tolerance_seconds`` of each other. The cost is linear, whereas a range
    join would compare every pair of rows with the same key. Time is bucketed into slots as long as a row's match
    window, so each window covers the end of one slot and the start of the next. On one timeline per key, a running
    minimum in each direction finds the first match in each of the two slots.
    """
    tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
    arrival_micros = to_epoch_micros(F.col("arrived_at"))
    delivery_cols = get_delivery_order_columns(right)
    boundary_events = right.where(F.col(key).isNotNull()).select(
        key,
        F.struct(
            *delivery_cols,
            *(name for name in right.columns if name not in delivery_cols),
        ).alias("_partner"),
        (
            arrival_micros - F.pmod(arrival_micros, F.lit(2 * tolerance_micros + 1))
        ).alias("_slot"),
        # Emit a start event just before the first left row that can match, and an end event just after the last.
        F.explode(
            F.create_map(
                F.lit(-1),
                arrival_micros - tolerance_micros,
                F.lit(1),
                arrival_micros + tolerance_micros,
            )
        ).alias("_side", "_at"),
        *delivery_cols,
    )
    timeline = union_all(
        [left.withColumns({"_at": arrival_micros, "_side": F.lit(0)}), boundary_events]
    )

    def build_candidate(side: int) -> Column:
        return F.when(
            F.col("_side") == side,
            F.struct((F.col("_slot") * side).alias("slot"), "_partner"),
        )

    def match_within_tolerance(candidate_col: str) -> Column:
        candidate = F.col(candidate_col)["_partner"]
        return F.when(
            F.abs(to_epoch_micros(candidate["arrived_at"]) - arrival_micros)
            <= tolerance_micros,
            candidate,
        )

    return (
        OrderedGroups.of(
            timeline,
            key,
            ["_at", "_side", *delivery_cols],
            census=union_all([left, right]),
        )
        .preceding(_entered=running_min(build_candidate(-1)))
        .following(_leaving=running_min(build_candidate(1)))
        .rows()
        .where(F.col("_side") == 0)
        .select(
            *left.columns,
            F.least(
                match_within_tolerance("_entered"), match_within_tolerance("_leaving")
            ).alias("partner"),
        )
    )


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    fact_id: str,
    fact_time: Column,
    version_time: Column,
    version: Column,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add ``version`` to each fact: the greatest version for its key at or before ``fact_time``, or null.

    ``version`` is a struct whose leading fields define the version order. Facts and versions are unioned into one
    timeline per key, so the cost is linear, whereas a range join would pair every fact with every version. See
    ``OrderedGroups.of`` for ``census``.
    """
    changes = (
        versions.where(F.col(key).isNotNull() & version_time.isNotNull())
        .groupBy(key, version_time.alias("_at"))
        .agg(F.max(version).alias("_version"))
        .withColumn("_is_fact", F.lit(False))
    )
    timeline = facts.withColumns({"_at": fact_time, "_is_fact": F.lit(True)})
    timeline = timeline.unionByName(changes, allowMissingColumns=True)
    return (
        OrderedGroups.of(timeline, key, ["_at", "_is_fact", fact_id], census)
        .preceding(version=running_max(F.col("_version")))
        .rows()
        .where("_is_fact")
        .select(*facts.columns, "version")
    )
