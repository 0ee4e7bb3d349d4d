"""Gap filling, ranking and pagination of aggregated metrics for charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstream.functions.money import coalesce_zero
from retailstream.operators.ordered import OrderedGroups, running_sum


def fill_missing_hours(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return 24 rows per key, zero-filling metrics for missing hours. ``df`` must be unique per key and ``hour``."""
    metric_cols = [name for name in df.columns if name not in (*key_cols, "hour")]
    metrics_by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour", F.struct(*metric_cols)))
    )
    all_hours = (
        df.groupBy(*key_cols)
        .agg(metrics_by_hour.alias("by_hour"))
        .withColumn("hour", explode_hours())
    )
    return all_hours.select(
        *key_cols,
        "hour",
        *(
            coalesce_zero(F.col("by_hour")[F.col("hour")][name]).alias(name)
            for name in metric_cols
        )
    )


def explode_hours() -> Column:
    """Return an expression that generates one row for each hour from 0 to 23."""
    return F.explode(F.sequence(F.lit(0), F.lit(23)))


def top_n_per_key(
    df: DataFrame, key: str, order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked in ``place``. Each task applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def with_row_number(
    df: DataFrame, order: Sequence[str], row_number_col: str
) -> DataFrame:
    """Add a global 1-based row number by ``order``, which must be unique. Large inputs are numbered in slices."""
    single_group = OrderedGroups.of(df.withColumn("_all", F.lit(0)), "_all", order)
    preceding_counts = single_group.preceding(
        **{row_number_col: running_sum(F.lit(1))}
    ).rows()
    return preceding_counts.withColumn(
        row_number_col, coalesce_zero(row_number_col) + 1
    ).drop("_all")


def paginate(
    df: DataFrame,
    order: Sequence[Column | str],
    offset: int,
    page_size: int,
    row_number_col: str,
) -> DataFrame:
    """Return up to ``page_size`` rows from ``offset``, with their global 1-based position in ``row_number_col``."""
    if offset < 0 or page_size < 1:
        raise ValueError(
            "a page needs a size of at least 1 and cannot start before the first row"
        )
    page_rows = df.orderBy(*order).offset(offset).limit(page_size)
    return page_rows.withColumn(
        row_number_col, F.row_number().over(Window.orderBy(*order)) + offset
    )
