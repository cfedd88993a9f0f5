"""Product rankings and price histories from the stored transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import month_of
from tillbook.functions.money import is_finite, sales_amount, round_to_cents
from tillbook.operators.ordered import (
    OrderedGroups,
    GroupAggregate,
    RowNumber,
    RunningSum,
)
from tillbook.operators.ranking import top_per_group
from tillbook.operators.runs import number_runs
from tillbook.operators.versions import to_booked_sales
from tillbook.session import truncate_lineage


def rank_monthly_bestsellers(transactions: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` products by sales per month and category, breaking ties by lowest product ID."""
    keys = ["sales_month", "category"]
    monthly_sales = (
        to_booked_sales(
            transactions.filter("product_id IS NOT NULL"),
            "product_id",
            "product_quantity",
        )
        .groupBy(
            month_of("transaction_date").alias("sales_month"), "category", "product_id"
        )
        .agg(
            round_to_cents(F.sum("amount")).alias("total_sales"),
            F.expr("coalesce(sum(product_quantity), 0) AS units"),
        )
    )
    top_products = top_per_group(
        monthly_sales, keys, [F.desc("total_sales"), "product_id"], k, "sales_rank"
    )
    return top_products.select(
        *keys, "sales_rank", "product_id", "total_sales", "units"
    )


def assign_abc_classes(
    transactions: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive sales and assign ABC classes by cumulative share of sales.

    Class A covers the first `a_percent` of sales, B continues up to `b_percent`, and C covers the rest.
    """
    # Whole cents sum exactly, so products at a class boundary are classified deterministically.
    products = truncate_lineage(
        transactions.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(round_to_cents(F.sum(sales_amount())).alias("total_sales"))
        .filter("total_sales > 0")
        .selectExpr(
            "*", "rint(total_sales * 100) AS cents", "-total_sales AS best_first"
        )
    )
    ranked = OrderedGroups(products, [], ["best_first", "product_id"]).annotate(
        products,
        sales_rank=RowNumber(),
        so_far=RunningSum("cents"),
        in_all=GroupAggregate(F.sum, "cents"),
    )
    return ranked.selectExpr(
        "product_id",
        "total_sales",
        "sales_rank",
        "so_far / in_all AS cumulative_share",
        f"""CASE WHEN (so_far - cents) * 100 < in_all * {a_percent} THEN 'A'
                 WHEN (so_far - cents) * 100 < in_all * {b_percent} THEN 'B' ELSE 'C' END AS abc_class""",
    )


def compute_price_periods(transactions: DataFrame) -> DataFrame:
    """Group consecutive sales at the same price into periods for each product and currency."""
    keys = ["product_id", "currency"]
    order_cols = ["transaction_date", "transaction_id"]
    sales = transactions.select(*keys, *order_cols, "product_price").dropna()
    sales = sales.filter(is_finite("product_price")).filter("product_price > 0")
    price_changed = F.expr("product_price != previous.product_price")
    return (
        number_runs(sales, keys, order_cols, "product_price", price_changed)
        .groupBy(*keys, F.expr("int(run_no) AS period_no"))
        .agg(
            F.max("product_price").alias("product_price"),
            F.max(F.when(price_changed, F.col("previous.product_price"))).alias(
                "previous_price"
            ),
            F.min("transaction_date").alias("first_sold"),
            F.max("transaction_date").alias("last_sold"),
            F.count("*").alias("n_transactions"),
        )
    )
