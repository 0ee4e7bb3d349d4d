"""Compare the graph operators with brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from retailstream.operators.baskets import Baskets
from retailstream.operators.components import connected_components


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1300), 300)
    edges = list(itertools.pairwise(chain)) + [
        (2500, leaf) for leaf in range(2000, 3000, 3)
    ]
    edges += [
        (rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(220)
    ] + [(5000, 5000)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        sorted(
            connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).collect()
        )
        == expected
    )


@pytest.fixture(scope="module")
def contents():
    """Return item lists for small baskets, fifty large baskets and one containing almost every item."""
    rng = random.Random(11)
    small_baskets = [rng.sample(range(40), rng.randint(1, 4)) for _ in range(150)]
    large_baskets = [rng.sample(range(70), rng.randint(9, 30)) for _ in range(50)]
    return [
        *small_baskets,
        *large_baskets,
        list(range(5, 100)),
        list(range(80, 95)),
        [500],
    ]


@pytest.fixture(scope="module")
def together(contents):
    cooccurrences = defaultdict(Counter)
    for items in contents:
        for item, other in itertools.permutations(items, 2):
            cooccurrences[item][other] += 1
    return cooccurrences


@pytest.fixture(scope="module")
def baskets(spark, contents):
    rows = [
        (basket, item)
        for basket, items in enumerate(contents)
        for item in items + items[:1]
    ]
    return Baskets(spark.createDataFrame(rows, "basket long, item long"), tile_items=6)


@pytest.mark.parametrize("min_together", [1, 2])
def test_top_partners_are_exact_without_exploding_large_baskets(
    baskets, together, min_together
):
    expected = []
    for item, cooccurrences in together.items():
        top_items = sorted(
            (-count, other)
            for other, count in cooccurrences.items()
            if count >= min_together
        )[:5]
        expected += [
            (item, rank, other, -neg_count)
            for rank, (neg_count, other) in enumerate(top_items, 1)
        ]
    result_df = baskets.top_partners(5, min_together).select(
        "item", "place", "other", "together"
    )
    assert sorted(result_df.collect()) == sorted(expected)


def test_many_bulk_baskets_are_not_expanded_to_pairs(spark):
    items_df = spark.range(50 * 2000).selectExpr(
        "id DIV 2000 AS basket", "id % 2000 + id DIV 2000 % 2 * 1000 AS item"
    )
    baskets = Baskets(items_df)
    assert baskets.meeting_cohorts.count() == 7
    result_df = (
        baskets.top_partners(1, 2)
        .where("item IN (0, 1500, 2999)")
        .select("item", "other", "together")
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 25),
        (1500, 1000, 50),
        (2999, 1000, 25),
    ]


def test_neighbour_counts(baskets, together):
    assert dict(baskets.neighbour_counts().collect()) == {
        item: len(neighbours) for item, neighbours in together.items()
    }


def test_page_rank_matches_brute_force_power_iteration(baskets, together):
    scores = dict.fromkeys(together, 1 / len(together))
    for _ in range(3):
        contribs = {item: scores[item] / together[item].total() for item in together}
        incoming = {
            item: sum(
                contribs[other] * weight for other, weight in together[item].items()
            )
            for item in together
        }
        scores = {
            item: 0.15 / len(together) + 0.85 * incoming[item] for item in together
        }
    assert dict(baskets.page_rank(3, 0.85).collect()) == pytest.approx(
        scores, rel=1e-10
    )
