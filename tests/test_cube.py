"""Test that the sales cube's partition count scales with input size and does not affect results."""

import re

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_tuples
from tillbook.analytics import sales
from tillbook.analytics.sales import CUBE_DIMENSIONS, build_sales_cube


def _make_transactions(spark, n_rows):
    """Generate transactions with skewed customer IDs: 20% guest, 20% null and the rest regular customers."""
    return spark.range(n_rows).selectExpr(
        "CASE id % 5 WHEN 0 THEN 'guest' WHEN 1 THEN NULL ELSE string(id div 20) END AS customer_id",
        "timestamp_ntz'2024-01-15 12:00:00' + make_dt_interval(nullif(int(id % 97), 0)) AS transaction_date",
        "string(nullif(id % 7, 0)) AS product_category",
        "string(nullif(id % 3, 0)) AS currency",
        "string(nullif(id % 2, 0)) AS payment_method",
        "id / 4 AS total_amount",
    )


def _count_rollup_partitions(cube_df) -> int:
    plan = cube_df._jdf.queryExecution().executedPlan().toString()
    return int(re.search(r"hashpartitioning\(customer_id#\d+, (\d+)\)", plan)[1])


def test_rollup_partition_count_scales_with_input_size(spark):
    n_rows = 1_000_000 * spark.sparkContext.defaultParallelism
    base_partitions, scaled_partitions = (
        _count_rollup_partitions(build_sales_cube(_make_transactions(spark, n)))
        for n in (n_rows, 6 * n_rows)
    )
    assert (
        scaled_partitions == 6 * base_partitions and n_rows / base_partitions <= 100_000
    )


def test_matches_builtin_cube_with_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(sales, "_CUBE_ROWS_PER_TASK", 50)
    transactions_df = _make_transactions(spark, 2000)
    expected_df = (
        transactions_df.selectExpr(
            "*",
            "trunc(transaction_date, 'month') AS sales_month",
            "product_category AS category",
        )
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().alias("rolled_up"),
            F.count("*").alias("n_transactions"),
            F.sum("total_amount").alias("total_sales"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
    )
    cube_df = build_sales_cube(transactions_df)
    assert _count_rollup_partitions(cube_df) >= 40
    assert_same_rows(
        collect_sorted_tuples(cube_df),
        collect_sorted_tuples(expected_df.select(cube_df.columns)),
    )
