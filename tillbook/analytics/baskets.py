"""Market basket analysis. A basket is the set of products one customer bought on one calendar day."""

from pyspark.sql import DataFrame

from tillbook.operators.components import connected_components
from tillbook.operators.itemsets import frequent_itemsets, frequent_pairs
from tillbook.schemas import GUEST_CUSTOMER_ID
from tillbook.session import truncate_lineage


def get_basket_items(transactions: DataFrame) -> DataFrame:
    """Return the distinct products in each basket, excluding the guest account because many shoppers share it."""
    valid_df = transactions.filter(
        f"customer_id != '{GUEST_CUSTOMER_ID}' AND product_id IS NOT NULL AND transaction_date IS NOT NULL"
    )
    items = valid_df.selectExpr(
        "struct(customer_id, date(transaction_date) AS day) AS basket",
        "product_id AS item",
    )
    return truncate_lineage(items.distinct())


def _count_baskets(items: DataFrame) -> int:
    return items.select("basket").distinct().count()


def find_frequent_pairs(transactions: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Find product pairs that co-occur in at least `min_baskets` baskets, with lift and confidence both ways."""
    items = get_basket_items(transactions)
    return frequent_pairs(items, min_baskets).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "n_both",
        "n_both / n_a AS confidence_ab",
        "n_both / n_b AS confidence_ba",
        f"n_both * {_count_baskets(items)}d / (double(n_a) * n_b) AS lift",
    )


def find_frequent_itemsets(
    transactions: DataFrame, support_denominator: int = 5000
) -> DataFrame:
    """Find itemsets of any size with support of at least 1 / `support_denominator` and at least two baskets."""
    items = get_basket_items(transactions)
    min_baskets = max(2, -(-_count_baskets(items) // support_denominator))
    return frequent_itemsets(items, min_baskets).selectExpr(
        "items AS products", "size(items) AS set_size", "n_baskets"
    )


def find_affinity_groups(
    transactions: DataFrame, jaccard_denominator: int = 50
) -> DataFrame:
    """Assign each product to its connected component in the co-purchase graph.

    Two products share an edge if they co-occur in at least two baskets and their Jaccard similarity
    is at least 1 / `jaccard_denominator`.
    """
    items = get_basket_items(transactions)
    edges = frequent_pairs(items).filter(
        f"n_both * {jaccard_denominator} >= n_a + n_b - n_both"
    )
    components = connected_components(
        items.selectExpr("item AS node").distinct(), edges
    )
    return components.selectExpr(
        "node AS product_id", "component AS group_id", "component_size AS group_size"
    )
