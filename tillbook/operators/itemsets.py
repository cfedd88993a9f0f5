"""Exact co-occurrence counts for market basket analysis. The input has one row per `basket` and `item`.

Large baskets are never collected into a single row or eagerly expanded into all their pairs, so a
single wholesale order does not incur quadratic cost.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.skew import LookupTable
from tillbook.session import truncate_lineage

# Number of items paired within one row (a tile), which bounds the pairs per item in a narrow basket.
TILE_ITEMS = 32


def item_counts(items: DataFrame) -> DataFrame:
    return items.groupBy("item").agg(F.count("*").alias("n_baskets"))


def frequent_pairs(
    items: DataFrame, min_baskets: int = 2, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return pairs `a` < `b` found in at least `min_baskets` baskets, with counts `n_both`, `n_a` and `n_b`.

    Baskets with more than `tile_items` items are wide. Candidate generation excludes each item from
    its widest wide basket, which prunes a single huge basket entirely. This is safe because a pair
    that occurs in two baskets occurs in one that is neither item's widest. Candidates are then
    looked up in the excluded baskets to complete their counts.
    """
    if min_baskets < 2:
        raise ValueError("min_baskets must be at least 2")
    frequent_items = LookupTable(
        item_counts(items).filter(f"n_baskets >= {min_baskets}"), ["item"]
    )
    items = frequent_items.join_to(items, "left_semi")
    wide_baskets = LookupTable(
        _basket_sizes(items).filter(f"width > {tile_items}"), ["basket"]
    )

    narrow_tiles = _collect_tiles(
        wide_baskets.join_to(items, "left_anti") if wide_baskets.n_rows else items,
        ["basket"],
    )
    if wide_baskets.n_rows:
        pairs = _count_with_wide_baskets(
            _pairs_within_tiles(narrow_tiles),
            truncate_lineage(wide_baskets.join_to(items)),
            tile_items,
        )
    else:
        pairs = _count_pairs(_pairs_within_tiles(narrow_tiles))

    pairs = pairs.filter(f"n_both >= {min_baskets}")
    for side in ("a", "b"):
        with_counts = frequent_items.join_to(pairs.withColumnRenamed(side, "item"))
        pairs = with_counts.withColumnsRenamed({"item": side, "n_baskets": f"n_{side}"})
    return pairs


def frequent_itemsets(
    items: DataFrame, min_baskets: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return itemsets of size two or more found in at least `min_baskets` baskets, as sorted `items` and `n_baskets`.

    Itemsets are extended one item at a time, from least to most frequent, using only frequent pairs.
    Popular items therefore generate few candidates, and the fan-out is independent of basket size.
    """
    pairs = frequent_pairs(items, min_baskets, tile_items)
    extensions = LookupTable(
        pairs.selectExpr(
            "if(n_a <= n_b, a, b) AS item", "if(n_a <= n_b, b, a) AS partner"
        ),
        ["item"],
    )
    prefixes = items.selectExpr("basket", "item", "array(item) AS items")
    results = []
    while True:
        candidates = extensions.join_to(prefixes).selectExpr(
            "basket", "partner AS item", "array_append(items, partner) AS items"
        )
        occurrences = truncate_lineage(
            candidates.join(items, ["basket", "item"], "left_semi")
        )
        counts = occurrences.groupBy("items").agg(F.count("*").alias("n_baskets"))
        frequent = LookupTable(counts.filter(f"n_baskets >= {min_baskets}"), ["items"])
        results.append(frequent.table)
        # Apriori property: a frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if frequent.n_rows < len(results) + 2:
            return reduce(DataFrame.union, results).withColumn(
                "items", F.sort_array("items")
            )
        prefixes = frequent.join_to(occurrences, "left_semi")


def _basket_sizes(items: DataFrame) -> DataFrame:
    return items.groupBy("basket").agg(F.count("*").alias("width"))


def _collect_tiles(items: DataFrame, keys: list[str]) -> DataFrame:
    return items.groupBy(*keys).agg(F.expr("sort_array(collect_list(item)) AS items"))


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n_both"))


def _pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    exploded = tiles.selectExpr("items", "posexplode(items) AS (place, a)")
    return exploded.selectExpr(
        "a", "explode(slice(items, place + 2, size(items))) AS b"
    )


def _pairs_across_tiles(tiles: DataFrame) -> DataFrame:
    """Generate pairs that span two tiles of a basket. Each tile pair has its own join key to avoid skew."""
    left_tiles = tiles.filter("tile < n_tiles - 1").selectExpr(
        "basket",
        "tile AS earlier",
        "explode(sequence(tile + 1, n_tiles - 1)) AS later",
        "items AS these",
    )
    right_tiles = tiles.filter("tile > 0").selectExpr(
        "basket",
        "explode(sequence(0L, tile - 1)) AS earlier",
        "tile AS later",
        "items AS those",
    )
    return (
        left_tiles.join(right_tiles, ["basket", "earlier", "later"])
        .selectExpr("explode(these) AS this", "those")
        .selectExpr("this", "explode(those) AS that")
        .selectExpr("least(this, that) AS a", "greatest(this, that) AS b")
    )


def _count_with_wide_baskets(
    narrow_pairs: DataFrame, wide_items: DataFrame, tile_items: int
) -> DataFrame:
    widest_baskets = truncate_lineage(
        wide_items.groupBy("item").agg(
            F.expr("max(struct(width, basket)).basket AS basket")
        )
    )
    remaining_items = wide_items.drop("width").join(
        widest_baskets, ["item", "basket"], "left_anti"
    )
    tiled_items = (
        LookupTable(_basket_sizes(remaining_items), ["basket"])
        .join_to(remaining_items)
        .selectExpr("*", f"ceil(width / {tile_items}) AS n_tiles")
        .selectExpr("*", "pmod(xxhash64(item), n_tiles) AS tile")
    )
    tiles = _collect_tiles(tiled_items, ["basket", "tile", "n_tiles"])
    pairs = _count_pairs(
        narrow_pairs.union(_pairs_within_tiles(tiles)).union(_pairs_across_tiles(tiles))
    )

    for side, other in (("a", "b"), ("b", "a")):
        excluded_baskets = widest_baskets.selectExpr(
            f"item AS {side}", f"basket AS widest_{side}"
        )
        other_items = wide_items.selectExpr(
            f"basket AS widest_{side}", f"item AS {other}", f"1 AS also_{side}"
        )
        pairs = pairs.join(excluded_baskets, side, "left").join(
            other_items, [f"widest_{side}", other], "left"
        )
    excluded_count_sql = (
        "coalesce(also_a, 0) + if(widest_a <=> widest_b, 0, coalesce(also_b, 0))"
    )
    return pairs.selectExpr("a", "b", f"n_both + {excluded_count_sql} AS n_both")
