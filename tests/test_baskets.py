"""Tests for frequent pairs, frequent itemsets and connected components against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.comparing import assert_same_rows, collect_sorted_tuples
from tillbook.operators.components import connected_components
from tillbook.operators.itemsets import frequent_itemsets, frequent_pairs

DDL = "basket int, item string"


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(2)
    products = [f"p{i:02d}" for i in range(40)]
    random_baskets = [
        rng.sample(products, rng.choice([1, 2, 3, 4, 9, 12])) for _ in range(60)
    ]
    return [sorted(basket) for basket in random_baskets + [products[:6]] * 3]


def baskets_to_rows(baskets):
    return [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]


def count_itemsets(baskets, size):
    return Counter(
        itemset for basket in baskets for itemset in combinations(basket, size)
    )


@pytest.mark.parametrize("tile_items", [3, 32])
def test_frequent_pair_counts_match_brute_force(frame, baskets, tile_items):
    item_counts = count_itemsets(baskets, 1)
    expected = [
        (a, b, n, item_counts[a,], item_counts[b,])
        for (a, b), n in count_itemsets(baskets, 2).items()
        if n >= 2
    ]
    pairs_df = frequent_pairs(
        frame(baskets_to_rows(baskets), DDL), tile_items=tile_items
    )
    assert_same_rows(
        collect_sorted_tuples(pairs_df.select("a", "b", "n_both", "n_a", "n_b")),
        expected,
    )


@pytest.mark.parametrize("tile_items", [3, 32])
def test_finds_frequent_itemsets_of_every_size(frame, baskets, tile_items):
    counts_by_size = [count_itemsets(baskets, size) for size in range(2, 13)]
    expected = [
        (list(itemset), n)
        for counts in counts_by_size
        for itemset, n in counts.items()
        if n >= 3
    ]
    assert_same_rows(
        collect_sorted_tuples(
            frequent_itemsets(frame(baskets_to_rows(baskets), DDL), 3, tile_items)
        ),
        expected,
    )


def test_large_basket_does_not_cause_pair_explosion(frame):
    """Enumerating all five billion pairs in the large basket would hang this test."""
    products = [f"p{i:06d}" for i in range(100_000)]
    items_df = frame(
        baskets_to_rows([products, products[:2], *([product] for product in products)]),
        DDL,
    )
    assert collect_sorted_tuples(
        frequent_pairs(items_df).select("a", "b", "n_both")
    ) == [(*products[:2], 2)]


def test_components_follow_chains_of_any_length(frame):
    chain = [f"c{i:03d}" for i in random.Random(3).sample(range(200), 200)]
    star = [f"s{i:02d}" for i in range(50)]
    edges = [*pairwise(chain), *((node, star[-1]) for node in star), ("alone", "alone")]
    components = [chain, star, ["alone"], ["unlinked"]]
    nodes_df = frame(
        [(node,) for component in components for node in component], "node string"
    )
    actual_df = connected_components(nodes_df, frame(edges, "a string, b string"))
    assert_same_rows(
        collect_sorted_tuples(actual_df),
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )


def test_long_chain_and_large_star_each_form_one_component(spark):
    """The chain takes over a dozen iterations, and query planning cost must not grow with each one."""
    nodes_df = spark.range(60_000).toDF("node")
    edges_df = nodes_df.filter("node % 30000 != 0").selectExpr(
        "node AS a", "if(node < 30000, node - 1, 30000) AS b"
    )
    assert collect_sorted_tuples(
        connected_components(nodes_df, edges_df).drop("node").distinct()
    ) == [(0, 30_000), (30_000, 30_000)]
