"""Pro-rata allocation of an order's paid amount across its lines.

Each line's share is proportional to its gross amount over the order's original total. Rounded shares may not sum
to the paid amount, so the line that completes the order (the first at which the running gross equals the original
total) is allocated the remaining balance instead.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstream.functions.money import coalesce_zero, share_to_the_cent
from retailstream.operators.joins import join_dimension
from retailstream.operators.ordered import OrderedGroups, running_min, running_sum
from retailstream.operators.versions import get_delivery_order_columns
from retailstream.schemas import MONEY_TOTAL

AllocationRule = Callable[[Column, Column, Column, int], Column]
EXACT_CENT_RULES: Mapping[str, AllocationRule] = {
    "final_detail_amount": share_to_the_cent
}


def allocate(
    lines: DataFrame,
    headers: DataFrame | None = None,
    *,
    rules: Mapping[str, AllocationRule] = EXACT_CENT_RULES,
    allocated: DataFrame | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Allocate paid amounts to ``lines`` in delivery order. Both order totals come from ``lines`` or ``headers``.

    Adds ``gross``, ``earlier_gross`` and ``is_last``. Each of ``rules`` adds the line's share as ``<name>`` and
    the sum of the preceding shares as ``earlier_<name>``. ``allocated`` is the output of previous calls for these
    orders, from which the running sums resume. See ``OrderedGroups.of`` for ``census``.
    """
    sort_cols = get_delivery_order_columns(lines)
    sum_cols = ["gross", *rules]
    original_total = coalesce_zero("original_total_amount")
    paid_total = coalesce_zero("final_total_amount")
    gross = F.col("gross")
    column_types = {
        field.name: field.dataType
        for df in (lines, headers)
        if df is not None
        for field in df.schema
    }
    scale = max(
        column_types[name].scale
        for name in ("sku_price", "original_total_amount", "final_total_amount")
    )
    prior_sums = {
        name: coalesce_zero(f"_brought_{name}") + coalesce_zero(f"_before_{name}")
        for name in sum_cols
    }
    completes_order = (prior_sums["gross"] + gross == original_total) & (
        coalesce_zero("_completions") == 0
    )
    # Rounding adjustment added to a line's pro-rata share if it completes the order.
    adjustments = {name: paid_total - prior_sums[name] - F.col(name) for name in rules}
    completion = F.when(
        completes_order,
        F.struct(
            *sort_cols,
            *(adjustment.alias(name) for name, adjustment in adjustments.items()),
        ),
    )
    with_running_sums = (
        OrderedGroups.of(
            _with_prior_allocations(lines, allocated, sum_cols),
            "order_id",
            sort_cols,
            census,
            joined_to=headers,
        )
        .with_columns(
            {
                "gross": F.try_multiply(
                    coalesce_zero("sku_price"), coalesce_zero("sku_num")
                )
            }
        )
        .with_columns(
            {
                name: rule(gross, original_total, paid_total, scale)
                for name, rule in rules.items()
            }
        )
        .preceding(**{f"_before_{name}": running_sum(F.col(name)) for name in sum_cols})
        .preceding(_completion=running_min(completion))
        .rows()
    )

    is_last = completes_order & F.col("_completion").isNull()
    result_cols = {"gross": gross, "earlier_gross": prior_sums["gross"]}
    for name in rules:
        result_cols[name] = F.col(name) + F.when(is_last, adjustments[name]).otherwise(
            0
        )
        result_cols[f"earlier_{name}"] = prior_sums[name] + coalesce_zero(
            f"_completion.{name}"
        )
    passthrough_cols = [
        name
        for name in with_running_sums.columns
        if name not in result_cols and not name.startswith("_")
    ]
    return with_running_sums.select(
        *passthrough_cols,
        is_last.alias("is_last"),
        *(amount.alias(name) for name, amount in result_cols.items()),
    )


def build_revision_rows(
    allocated: DataFrame, published: DataFrame | None, revision: int, *compare_cols: str
) -> DataFrame:
    """Return the ``allocated`` rows that are not yet ``published``, or whose share or ``compare_cols`` changed.

    A late-arriving line can change the shares of the other lines in its order. Adds ``revision`` (0 for a new
    line) and ``amount_change``, the delta to apply to sums over the published rows.
    """
    share = F.col("final_detail_amount")
    published_state = F.col("_published")
    if published is None:
        return allocated.withColumns({"revision": F.lit(0), "amount_change": share})
    state = F.struct(share.cast(MONEY_TOTAL).alias("share"), *compare_cols)
    published_shares = published.select("order_detail_id", state.alias("_published"))
    changed = allocated.join(published_shares, "order_detail_id", "left").where(
        ~state.eqNullSafe(published_state)
    )
    revision_col = F.when(published_state.isNull(), 0).otherwise(revision)
    return changed.withColumns(
        {
            "revision": revision_col,
            "amount_change": share - coalesce_zero(published_state.share),
        }
    ).drop("_published")


def _with_prior_allocations(
    lines: DataFrame, allocated: DataFrame | None, sum_cols: list[str]
) -> DataFrame:
    """Add each order's sums and count of completing lines, aggregated over the previously ``allocated`` lines."""
    aggregates = {
        "_completions": F.count_if("is_last"),
        **{f"_brought_{name}": F.sum(name) for name in sum_cols},
    }
    if allocated is None:
        return lines.withColumns(dict.fromkeys(aggregates, F.lit(0)))
    order_totals = allocated.groupBy("order_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_dimension(lines, order_totals, "order_id", "left")
