"""Mix data sources according to target weights, with exact word budgets.

The documents of each source are ordered by hash. A source is repeated for as many full epochs as its budget allows,
followed by a partial epoch that ends where the cumulative word count reaches the remaining budget. Finding that
cutoff shuffles only word counts. Applying it is a per-source lookup, so the texts are not shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstream.llm.frames import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    left_join_as_struct,
    stored,
    text_or_empty,
)
from retailstream.operators.joins import join_dimension
from retailstream.operators.ordered import OrderedGroups, running_sum

RANGES_PER_PARTITION = 4


@dataclass(frozen=True)
class MixturePlan:
    """A sampling plan for a data mixture. ``cuts`` has one row per source with its budget and cutoff."""

    docs: DataFrame
    sizes: DataFrame
    cuts: DataFrame
    source_key: Column
    draw: Column
    text: str

    def allocation(self) -> DataFrame:
        """Return ``id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` for each document.

        ``taken`` is the number of words sampled across all epochs.
        """
        df, cutoff_col = left_join_as_struct(
            self.sizes, F.col("source"), self.cuts, self.cuts.count()
        )
        cutoff, size = F.col(cutoff_col), F.col("size")
        sampled_words = cutoff.epochs * size + _words_in_last_epoch(
            cutoff, F.col("draw"), size
        )
        metrics = {
            "source_size": cutoff.source_size,
            "target": cutoff.target,
            "taken": sampled_words,
        }
        return df.select(
            "id",
            F.col("source.name").alias("source"),
            size,
            *(c.alias(n) for n, c in metrics.items()),
        )

    def rows(self) -> DataFrame:
        """Return one row per document and ``epoch`` it is sampled in, with the sampled word count as ``n_words``.

        The last document of each source is truncated to fit. Sort by ``epoch`` and ``draw`` to randomize the order.
        """
        df, cutoff_col = left_join_as_struct(
            self.docs, self.source_key, self.cuts, self.cuts.count()
        )
        df = df.withColumns({"n_words": word_count(self.text), "draw": self.draw})
        cutoff, size = F.col(cutoff_col), F.col("n_words")
        last_epoch_words = _words_in_last_epoch(cutoff, F.col("draw"), size)
        num_epochs = F.when(
            size > 0, cutoff.epochs + (last_epoch_words > 0).cast("long")
        )
        df = df.withColumn(
            "epoch",
            F.explode(F.when(num_epochs > 0, F.sequence(F.lit(0), num_epochs - 1))),
        )
        sampled_words = F.when(F.col("epoch") < cutoff.epochs, size).otherwise(
            last_epoch_words
        )
        text = F.when(
            sampled_words < size, _take_first_words(F.col(self.text), sampled_words)
        ).otherwise(F.col(self.text))
        return df.withColumns({self.text: text, "n_words": sampled_words}).drop(
            cutoff_col
        )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    *,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
    total_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> MixturePlan:
    """Allocate ``total_share`` times the word count of ``docs`` across sources by ``weights`` (source, weight).

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight. Each
    source contributes exactly its target, rounded to whole words, and row selection is deterministic.

    A null source is treated as a regular source. Sources without a positive weight contribute nothing, and multiple
    weights for one source are summed. Null and empty texts have size 0 and are never sampled. Rows with the same id
    and text have the same hash; if the cutoff falls on them, they split the remaining words equally, rounded down.
    """
    source_key = F.struct(F.col(source).alias("name"))
    sample_hash = F.xxhash64(F.lit(seed), id_column, text)
    columns = {
        "id": F.col(id_column),
        "source": source_key,
        "draw": sample_hash,
        "size": word_count(text),
    }
    sizes = stored(
        docs.select(*(column.alias(name) for name, column in columns.items()))
    )

    # Hashes are uniform, so their leading bits split even the largest source into equal ranges without sampling.
    num_ranges = RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucketed_df = sizes.withColumn(
        "range", F.shiftright("draw", 64 - num_ranges.bit_length())
    )
    range_sizes = stored(
        bucketed_df.groupBy("source", "range").agg(F.sum("size").alias("size"))
    )
    budgets = stored(
        _compute_source_budgets(range_sizes, weights, total_share, max_epochs)
    )
    num_sources = budgets.count()

    offsets = range_sizes.select(
        "source", "range", _exclusive_cumsum(["source"], "range").alias("offset")
    )
    positions = (
        bucketed_df.repartition("source", "range")
        .groupBy("source", "range", "draw")
        .agg(F.sum("size").alias("size"))
    )
    positions = positions.withColumn(
        "before", _exclusive_cumsum(["source", "range"], "draw")
    ).join(offsets, ["source", "range"])
    remaining_words = F.col("rest") - F.col("offset") - F.col("before")
    cutoffs = join_dimension(
        positions, budgets, "source", dimension_rows=num_sources
    ).where((remaining_words > 0) & (remaining_words <= F.col("size")))
    cutoffs = cutoffs.select(
        "source", F.struct("draw", "size", remaining_words.alias("words")).alias("last")
    )
    return MixturePlan(
        docs,
        sizes,
        stored(budgets.join(cutoffs, "source", "left")),
        source_key,
        sample_hash,
        text,
    )


def build_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(F.col(source).alias("source")).distinct()
    sources = sources.withColumns(
        {"all": F.lit(0), "is_null": F.col("source").isNull()}
    )
    ranked_sources = OrderedGroups.of(
        stored(sources), "all", ["is_null", "source"]
    ).preceding(rank=running_sum(F.lit(1)))
    cycle_idx = F.coalesce("rank", F.lit(0)) % len(cycle)
    return ranked_sources.rows().select(
        "source", F.lit([float(weight) for weight in cycle])[cycle_idx].alias("weight")
    )


def word_count(text: str) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def _compute_source_budgets(
    range_sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size and target, splitting the target into full ``epochs`` and ``rest`` remaining words."""
    source_col, weight = weights.columns
    weights = weights.groupBy(
        F.struct(F.col(source_col).alias("name")).alias("source")
    ).agg(F.sum(weight).alias("weight"))
    sources = (
        range_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source", "left")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    sources = stored(sources.withColumns({"weight": weight, "cap": cap}))

    words_per_weight = _compute_words_per_weight(sources, total_share)
    sources = sources.withColumn(
        "target", F.least("cap", F.col("weight") * words_per_weight)
    )
    budget = F.round("target").cast("long")
    divisor = F.greatest("source_size", F.lit(1))
    full_epochs = F.call_function("div", budget, divisor)
    remainder = budget % divisor
    return sources.select(
        "source",
        "source_size",
        "target",
        full_epochs.alias("epochs"),
        remainder.alias("rest"),
    )


def _compute_words_per_weight(sources: DataFrame, total_share: float) -> float:
    """Compute the words per unit of weight after redistributing the excess from capped sources (water-filling).

    Sources reach their caps in order of cap / weight. Treating too few or too many of them as capped underestimates
    the result, so the correct value is the maximum over all candidates.
    """
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not total_weight:
        return 0.0
    weighted_sources = sources.where("weight > 0").withColumns(
        {"all": F.lit(0), "fills_at": F.col("cap") / F.col("weight")}
    )
    ordered_sources = OrderedGroups.of(weighted_sources, "all", ["fills_at", "source"])
    ordered_sources = ordered_sources.preceding(
        full=running_sum(F.col("cap"))
    ).following(later=running_sum(F.col("weight")))
    words_per_weight = (total_size * total_share - F.col("full")) / (
        F.col("weight") + F.col("later")
    )
    return (
        ordered_sources.rows()
        .fillna(0, ["full", "later"])
        .agg(F.max(words_per_weight))
        .first()[0]
    )


def _exclusive_cumsum(partition_cols: list[str], order_col: str) -> Column:
    return F.sum("size").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - F.col("size")


def _words_in_last_epoch(cutoff: Column, sample_hash: Column, size: Column) -> Column:
    boundary = cutoff["last"]
    prorated_words = F.call_function(
        "div", boundary["words"].cast("decimal(19, 0)") * size, boundary["size"]
    )
    return (
        F.when(sample_hash < boundary["draw"], size)
        .when(sample_hash == boundary["draw"], prorated_words)
        .otherwise(0)
    )


def _take_first_words(text: Column, num_words: Column) -> Column:
    # A possessive quantifier is matched iteratively; a greedy one would recurse once per word.
    return F.regexp_substr(
        text,
        F.concat(
            F.lit(f"^(?:{WHITESPACE_PATTERN}*+{WORD_PATTERN}+){{"),
            num_words.cast("string"),
            F.lit("}+"),
        ),
    )
