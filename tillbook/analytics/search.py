"""Keyword search over the transactions' product text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import sales_amount
from tillbook.functions.text import words
from tillbook.operators.ranking import top_per_group
from tillbook.session import truncate_lineage

SEARCHED_COLUMNS = ("product_name", "product_brand", "product_category")


def search_transactions(
    transactions: DataFrame, queries: Sequence[str], max_hits: int = 20
) -> DataFrame:
    """Return the latest `max_hits` hits per query, with the count and total sales of all its hits.

    A transaction matches if every query token appears among its `SEARCHED_COLUMNS`. All queries share one scan.
    """
    tokenized = transactions.select(
        "transaction_id",
        "transaction_date",
        "product_name",
        sales_amount().alias("amount"),
        F.explode(F.array(words(*SEARCHED_COLUMNS))).alias("words"),
    )
    match_exprs = [
        F.when(F.size(F.array_except(words(F.lit(query)), "words")) == 0, query)
        for query in dict.fromkeys(queries)
    ]
    hits = tokenized.withColumn("search_text", F.explode(F.array(*match_exprs))).filter(
        "search_text IS NOT NULL"
    )
    hits = truncate_lineage(hits.drop("words"))

    order_cols = [F.desc_nulls_last("transaction_date"), "transaction_id"]
    latest_hits = top_per_group(hits, ["search_text"], order_cols, max_hits, "hit_rank")
    query_totals = hits.groupBy("search_text").agg(
        F.count("*").alias("n_hits"), F.sum("amount").alias("hit_sales")
    )
    return latest_hits.join(F.broadcast(query_totals), "search_text").select(
        "search_text",
        "hit_rank",
        "transaction_id",
        "product_name",
        "n_hits",
        "hit_sales",
    )
