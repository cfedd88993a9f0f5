"""Product recommendations based on customer category affinity and product popularity.

A product's score is proportional to the probability that the customer buys it next: their purchase count in
its category, smoothed toward the global category mix, times the product's share of that category's buyers.

Products rank the same within a category for every customer. Candidates can therefore be limited to the top
n + k products of each category the customer has bought from, and of the overall ranking, where n is the number
of products they have already bought there. The result is the same as scoring the whole catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ordered import OrderedGroups, GroupAggregate, RowNumber
from tillbook.operators.ranking import top_per_group
from tillbook.operators.skew import LookupTable
from tillbook.schemas import GUEST_CUSTOMER_ID
from tillbook.session import truncate_lineage

# Weight of the global prior, as a pseudo-count of purchases per customer.
SMOOTHING_PURCHASES = 5


def recommend_products(transactions: DataFrame, cutoff: date, k: int = 5) -> DataFrame:
    """Return the top `k` unpurchased products for each customer seen before `cutoff`, with a `bought_later` flag."""
    purchases = truncate_lineage(_purchases(transactions, cutoff))
    training = purchases.filter("bought_before")
    catalogue = LookupTable(_catalogue(training), ["product_id"])
    n_purchases = catalogue.table.agg(F.sum("n_buyers")).first()[0] or 1

    # `shelf` is the ranking group key: a category, or a null category for the overall ranking.
    explode_groups = "explode(array(category, NULL)) AS category_or_all"
    group_key = "struct(category_or_all) AS shelf"
    group_products = catalogue.table.selectExpr("*", explode_groups).selectExpr(
        group_key, "product_id", "n_buyers", "-n_buyers AS best_first"
    )
    rankings = OrderedGroups(
        group_products, ["shelf"], ["best_first", "product_id"], 2 * catalogue.n_rows
    ).annotate(
        group_products,
        place=RowNumber(),
        shelf_buyers=GroupAggregate(F.sum, "n_buyers"),
    )
    candidate_ranks = (
        catalogue.join_to(training.select("customer_id", "product_id"))
        .selectExpr("customer_id", explode_groups)
        .groupBy("customer_id", F.expr(group_key))
        .agg(F.count("*").alias("n_bought"))
        .selectExpr("*", f"explode(sequence(1L, n_bought + {k})) AS place")
    )
    category_affinity = "if(shelf.category_or_all IS NULL, 0, n_bought / shelf_buyers)"
    global_prior = f"{SMOOTHING_PURCHASES}d / {n_purchases}"
    candidates = (
        LookupTable(
            rankings.select("shelf", "place", "product_id", "n_buyers", "shelf_buyers"),
            ["shelf", "place"],
        )
        .join_to(candidate_ranks)
        .selectExpr(
            "customer_id",
            "product_id",
            f"n_buyers * ({category_affinity} + {global_prior}) AS score",
        )
    )
    unpurchased = (
        candidates.unionByName(purchases.drop("category"), allowMissingColumns=True)
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.expr("any(bought_before) IS TRUE AS bought_before"),
            F.expr("any(bought_later) IS TRUE AS bought_later"),
        )
        .filter("score IS NOT NULL AND NOT bought_before")
    )
    top_k = top_per_group(
        unpurchased, ["customer_id"], [F.desc("score"), "product_id"], k, "rec_rank"
    )
    return top_k.select(
        "customer_id", "rec_rank", "product_id", "score", "bought_later"
    )


def _purchases(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per customer and product, with the category it was purchased under before the cutoff."""
    is_before_cutoff = F.expr("date(transaction_date)") < cutoff
    return (
        transactions.filter(f"customer_id != '{GUEST_CUSTOMER_ID}'")
        .dropna(subset=["product_id", "transaction_date"])
        .groupBy("customer_id", "product_id")
        .agg(
            F.bool_or(is_before_cutoff).alias("bought_before"),
            F.bool_or(~is_before_cutoff).alias("bought_later"),
            F.max(
                F.when(is_before_cutoff, F.expr("coalesce(product_category, '')"))
            ).alias("category"),
        )
    )


def _catalogue(training: DataFrame) -> DataFrame:
    """Return each product's buyer count and most frequent category."""
    return (
        training.groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("n_buyers"),
            F.expr("max(struct(count, category)).category AS category"),
        )
    )
