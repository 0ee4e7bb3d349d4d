"""Market basket analysis on the item co-occurrence graph, exact for baskets of any size.

A basket of n items yields n * n pairs, so large baskets are never expanded into item pairs. Items that appear in
exactly the same large baskets form a *cohort*. They are interchangeable within those baskets, so co-occurrence is
computed between cohorts. The cost depends only on how the large baskets overlap, not on how many there are.
"""

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstream.functions.money import coalesce_zero
from retailstream.operators.joins import join_dimension
from retailstream.operators.series import top_n_per_key
from retailstream.storage import cached, materialize

TILE_ITEMS = 512
"""Tile size for pair counting. Baskets with more items than this are treated as large."""

ITERATIONS_PER_CHECKPOINT = 5


class Baskets:
    """Baskets of distinct items, built from a DataFrame with ``basket`` and ``item`` columns."""

    def __init__(self, df: DataFrame, tile_items: int = TILE_ITEMS):
        self._tile_items = tile_items
        deduplicated = df.select("basket", "item").distinct()
        sizes = deduplicated.groupBy("basket").agg(F.count("*").alias("size"))
        basket_items = materialize(join_dimension(deduplicated, sizes, "basket"))
        is_large = F.col("size") > tile_items
        self._members = basket_items
        self._large = basket_items.where(is_large)
        self._ordinary = basket_items.where(~is_large & (F.col("size") > 1))
        self._large_baskets = self._large.select("basket").distinct().count()

        # Hash each item's set of large baskets to 128 bits without collecting it. The cohort id is its minimum item.
        hash_halves = [
            F.bit_xor(F.when(is_large, F.xxhash64("basket", F.lit(n)))).alias(
                f"half_{n}"
            )
            for n in range(2)
        ]
        aggregates = F.count("*").alias("baskets"), F.sum(F.col("size") - 1).alias(
            "weight"
        )
        self._items = materialize(
            basket_items.groupBy("item").agg(*aggregates, *hash_halves)
        )
        if self._large_baskets:
            large_basket_items = self._items.dropna()
            cohort_ids = large_basket_items.groupBy("half_0", "half_1").agg(
                F.min("item").alias("cohort")
            )
            self._cohorts = materialize(
                join_dimension(
                    large_basket_items, cohort_ids, ["half_0", "half_1"]
                ).select("item", "cohort")
            )

    def top_partners(self, top_n: int, min_pair_count: int) -> DataFrame:
        """Rank co-occurring items per ``item``, with ``place``, ``other``, ``together``, ``confidence``, ``lift``."""
        pair_counts = self._counted_pairs(self._ordinary)
        if self._large_baskets:
            pair_counts = self._with_shared(pair_counts).withColumn(
                "together", F.col("together") + coalesce_zero("shared")
            )
            candidates = _symmetrize_pairs(pair_counts).unionByName(
                self._best_by_cohort(top_n, min_pair_count)
            )
            pairs = candidates.where(F.col("together") >= min_pair_count).groupBy(
                "item", "other"
            )
            pairs = pairs.agg(F.max("together").alias("together"))
        else:
            pairs = _symmetrize_pairs(
                pair_counts.where(F.col("together") >= min_pair_count)
            )
        top_pairs = top_n_per_key(pairs, "item", [F.desc("together"), "other"], top_n)

        item_counts = self._items.select("item", "baskets")
        top_pairs = join_dimension(
            join_dimension(top_pairs, item_counts, "item"),
            item_counts.toDF("other", "other_baskets"),
            "other",
        )
        num_baskets = self._members.agg(F.count_distinct("basket")).scalar()
        confidence = F.col("together") / F.col("baskets")
        lift = confidence / (F.col("other_baskets") / num_baskets)
        return top_pairs.select(
            "item",
            "place",
            "other",
            "together",
            confidence.alias("confidence"),
            lift.alias("lift"),
        )

    def neighbour_counts(self) -> DataFrame:
        """Count each ``item``'s ``neighbours``, the other items it shares a basket with. Omits isolated items."""
        pairs = self._counted_pairs(self._ordinary)
        if self._large_baskets:
            pairs = self._with_shared(pairs).where(F.col("shared").isNull())
        counts = pairs.select(
            F.explode(F.array("item", "other")).alias("item"),
            F.lit(1).alias("neighbours"),
        )
        if self._large_baskets:
            cohort_sizes = self._cohorts.groupBy(
                F.col("cohort").alias("other_cohort")
            ).count()
            cohort_neighbours = join_dimension(
                self.meeting_cohorts, cohort_sizes, "other_cohort"
            ).groupBy("cohort")
            cohort_neighbours = cohort_neighbours.agg(
                (F.sum("count") - 1).alias("neighbours")
            )
            counts = counts.unionByName(
                join_dimension(self._cohorts, cohort_neighbours, "cohort").select(
                    "item", "neighbours"
                )
            )
        return counts.groupBy("item").agg(F.sum("neighbours").alias("neighbours"))

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Return each ``item``'s PageRank ``score``, with edges weighted by the number of shared baskets.

        The edges are never built. Each item contributes ``score / weight`` to each of its baskets and receives the
        other items' contributions, so an iteration is linear in the number of basket rows.
        """
        weights = self._items.where(F.col("weight") > 0).select("item", "weight")
        num_items = weights.count()
        scores = weights.select("item", F.lit(1 / max(num_items, 1)).alias("score"))
        if not num_items:
            return scores
        small_baskets, large_baskets = (
            join_dimension(
                basket_items, weights, "item", dimension_rows=num_items
            ).select("basket", "item", "weight")
            for basket_items in (self._ordinary, self._large)
        )
        with cached(
            small_baskets.repartition("basket").sortWithinPartitions("basket")
        ) as small_baskets:
            for iteration in range(1, iterations + 1):
                received = _propagate_by_window(
                    _with_contribution(small_baskets, scores, num_items)
                )
                if self._large_baskets:
                    contributions = _with_contribution(large_baskets, scores, num_items)
                    received = received.unionByName(
                        _propagate_by_aggregate(contributions, self._large_baskets)
                    )
                score = (1 - damping) / num_items + damping * F.sum("received")
                scores = received.groupBy("item").agg(score.alias("score"))
                if (
                    self._large_baskets
                    or iteration % ITERATIONS_PER_CHECKPOINT == 0
                    or iteration == iterations
                ):
                    scores = materialize(scores)
        return scores

    @functools.cached_property
    def meeting_cohorts(self) -> DataFrame:
        """Co-occurring ``cohort``, ``other_cohort`` pairs, including self-pairs, with ``shared`` large-basket count."""
        representatives = self._cohorts.where(F.col("item") == F.col("cohort")).select(
            "item"
        )
        basket_cohorts = join_dimension(
            self._large.select("basket", "item"), representatives, "item"
        )
        sizes = basket_cohorts.groupBy("basket").agg(F.count("*").alias("size"))
        basket_cohorts = materialize(join_dimension(basket_cohorts, sizes, "basket"))
        self_pairs = basket_cohorts.groupBy("item", F.col("item").alias("other")).agg(
            F.count("*").alias("together")
        )
        return materialize(
            _symmetrize_pairs(self._counted_pairs(basket_cohorts))
            .union(self_pairs)
            .toDF("cohort", "other_cohort", "shared")
        )

    def _counted_pairs(self, basket_items: DataFrame) -> DataFrame:
        """Count baskets (``together``) per pair ``item`` < ``other``, joining each pair of a basket's tiles once."""
        num_tiles = F.ceil(F.col("size") / self._tile_items)
        tile = F.pmod(F.hash("item"), num_tiles)
        join_keys = ["basket", "low", "high"]
        lower = basket_items.select(
            "basket", tile, F.explode(F.sequence(tile, num_tiles - 1)), "item"
        ).toDF(*join_keys, "one")
        upper = basket_items.select(
            "basket", F.explode(F.sequence(F.lit(0), tile)), tile, "item"
        ).toDF(*join_keys, "another")
        # The join's output is far larger than its input, so the partition count must not be based on input size.
        num_partitions = int(
            basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        cooccurrences = (
            lower.repartition(num_partitions, *join_keys)
            .join(upper, join_keys)
            .where("low < high OR one < another")
        )
        pair_cols = F.least("one", "another").alias("item"), F.greatest(
            "one", "another"
        ).alias("other")
        return cooccurrences.groupBy(*pair_cols).agg(F.count("*").alias("together"))

    def _with_shared(self, pairs: DataFrame) -> DataFrame:
        """Add ``shared``, the number of large baskets containing both items, or null if there are none."""
        for cohorts in (self._cohorts, self._cohorts.toDF("other", "other_cohort")):
            pairs = join_dimension(pairs, cohorts, cohorts.columns[0], "left")
        return join_dimension(
            pairs, self.meeting_cohorts, ["cohort", "other_cohort"], "left"
        )

    def _best_by_cohort(self, top_n: int, min_pair_count: int) -> DataFrame:
        """Return each item's top co-occurring items, counting large baskets only.

        Small baskets only increase counts, so a pair that occurs in none of them and misses the top N here cannot
        make the overall top N. Keeps ``top_n + 1`` candidates because an item may be in its own cohort's top N.
        """
        lowest_ids = top_n_per_key(self._cohorts, "cohort", ["item"], top_n + 1).select(
            "item", "cohort"
        )
        cohort_pairs = self.meeting_cohorts.withColumnRenamed(
            "shared", "together"
        ).where(F.col("together") >= min_pair_count)
        # A cohort's id is its minimum item, so the top items all belong to the top cohorts.
        cohort_pairs = top_n_per_key(
            cohort_pairs, "cohort", [F.desc("together"), "other_cohort"], top_n + 1
        ).drop("place")
        candidates = cohort_pairs.join(
            lowest_ids.toDF("other", "other_cohort"), "other_cohort"
        )
        top_candidates = top_n_per_key(
            candidates, "cohort", [F.desc("together"), "other"], top_n + 1
        )
        top_candidates = top_candidates.groupBy("cohort").agg(
            F.collect_list(F.struct("other", "together")).alias("partners")
        )
        item_pairs = join_dimension(self._cohorts, top_candidates, "cohort").select(
            "item", F.inline("partners")
        )
        return item_pairs.where(F.col("item") != F.col("other"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    reversed_pair = F.struct(F.col("other").alias("item"), F.col("item").alias("other"))
    return pairs.select(
        F.inline(F.array(F.struct("item", "other"), reversed_pair)), "together"
    )


def _with_contribution(
    basket_items: DataFrame, scores: DataFrame, num_items: int
) -> DataFrame:
    scored = join_dimension(basket_items, scores, "item", dimension_rows=num_items)
    return scored.select(
        "basket", "item", (F.col("score") / F.col("weight")).alias("stake")
    )


def _propagate_by_window(contributions: DataFrame) -> DataFrame:
    """Sum the other items' contributions for each item in a basket. Needs no shuffle if partitioned by basket."""
    basket_total = F.sum("stake").over(Window.partitionBy("basket"))
    return contributions.select(
        "item", (basket_total - F.col("stake")).alias("received")
    )


def _propagate_by_aggregate(contributions: DataFrame, num_baskets: int) -> DataFrame:
    """Like ``_propagate_by_window``, but aggregates and joins so that large baskets stay spread across tasks."""
    basket_totals = contributions.groupBy("basket").agg(F.sum("stake").alias("pot"))
    joined = join_dimension(
        contributions, basket_totals, "basket", dimension_rows=num_baskets
    )
    return joined.select("item", (F.col("pot") - F.col("stake")).alias("received"))
