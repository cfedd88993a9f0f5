"""Mergeable sketches for approximating non-additive metrics: distinct counts, percentiles and heavy hitters."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import day_of
from tillbook.functions.money import is_finite
from tillbook.sinks.warehouse import Table

BUYER_SKETCHES = Table(
    "daily_buyer_sketches",
    "day date, n_transactions bigint, buyers binary",
    key=("day",),
)

# 2^14 registers: a standard error of 0.8 percent in at most 16 KB.
_HLL_LG_CONFIG_K = 14
_QUANTILE_ACCURACY = 2000
_MAX_ITEMS_TRACKED = 10_000
_NUM_MERGE_TASKS = 256


def customer_sketch() -> Column:
    """Aggregate `customer_id` into a HyperLogLog sketch. IDs are hashed because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_LG_CONFIG_K)


def build_daily_buyer_sketches(transactions: DataFrame) -> DataFrame:
    """Build the daily transaction counts and buyer sketches for the `BUYER_SKETCHES` table."""
    return (
        transactions.filter("customer_id IS NOT NULL AND transaction_date IS NOT NULL")
        .groupBy(day_of("transaction_date").alias("day"))
        .agg(F.count("*").alias("n_transactions"), customer_sketch().alias("buyers"))
    )


def _sketch_union_aggs() -> list[Column]:
    return [
        F.expr("coalesce(sum(n_transactions), 0) AS n_transactions"),
        F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS approx_customers"),
    ]


def estimate_buyers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the transaction count and estimated distinct buyers for an inclusive date range."""
    return sketches.filter(F.col("day").between(start_date, end_date)).agg(
        *_sketch_union_aggs()
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Return transaction counts and estimated distinct buyers per day, per month and overall."""
    periods = sketches.selectExpr(
        "*",
        "stack(3, 'day', day, 'month', trunc(day, 'month'), 'all', date(NULL)) AS (level, start)",
    )
    estimates = periods.groupBy("level", "start").agg(
        F.min("day").alias("first_day"), *_sketch_union_aggs()
    )
    return estimates.selectExpr(
        "level",
        "coalesce(start, first_day) AS period_start",
        "n_transactions",
        "approx_customers",
    )


def estimate_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of finite amounts per category and currency, with at most 0.05% rank error."""
    return (
        transactions.filter(is_finite("total_amount"))
        .groupBy(F.col("product_category").alias("category"), "currency")
        .agg(
            F.count("*").alias("n_transactions"),
            F.percentile_approx(
                "total_amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
            ).alias("q"),
        )
        .selectExpr(
            "category",
            "currency",
            "n_transactions",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.004
) -> DataFrame:
    """Find the non-null values in each given string column whose estimated share of rows is at least `min_share`.

    A single scan builds a frequent-items sketch per task and column, with count error below 0.04% of the rows.
    Sketches are merged in two stages to bound the number that the final task receives.
    """
    k = math.ceil(1 / min_share) + 1
    capacity = max(k, _MAX_ITEMS_TRACKED)
    top_k_sql = ", ".join(
        f"'{name}', approx_top_k_estimate(approx_top_k_combine({name}, {capacity}), {k})"
        for name in columns
    )
    sketches = (
        F.expr(f"approx_top_k_accumulate({name}, {capacity}) AS {name}")
        for name in columns
    )
    return (
        df.select(*columns)
        .withColumn("salt", F.spark_partition_id() % _NUM_MERGE_TASKS)
        .groupBy("salt")
        .agg(F.count("*").alias("n_rows"), *sketches)
        # Group by a constant: a global aggregate would try to combine zero sketches in an empty partition and fail.
        .groupBy(F.lit("all"))
        .agg(F.sum("n_rows").alias("n_rows"), F.expr(f"map({top_k_sql}) AS tops"))
        .selectExpr("n_rows", "explode(tops) AS (column_name, top)")
        .selectExpr("n_rows", "column_name", "inline(top) AS (key_value, approx_rows)")
        .filter(f"key_value IS NOT NULL AND approx_rows >= n_rows * {min_share}")
        .drop("n_rows")
    )
