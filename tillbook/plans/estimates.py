"""Plans for sketches and ML models. Most have no exact expected output, so tests measure accuracy instead."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics.sketches import (
    BUYER_SKETCHES,
    estimate_buyers_by_period,
    build_daily_buyer_sketches,
    find_heavy_hitters,
    estimate_amount_percentiles,
)
from tillbook.models.anomalies import score_anomalies
from tillbook.models.elasticity import category_elasticities
from tillbook.models.forecast import forecast_category_sales
from tillbook.models.imputation import impute_categories
from tillbook.models.recommendations import recommend_products
from tillbook.models.repeat_purchase import predict_repeat_purchases
from tillbook.models.segments import segment_customers
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.tables import read_table

# The stored history runs through November 2024. The final weeks are held out to evaluate predictions.
FORECAST_FROM = date(2024, 11, 3)
HELD_OUT_FROM = date(2024, 10, 1)
HELD_OUT_TO = date(2024, 11, 30)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily buyer sketches and use them to estimate distinct buyers per day, per month and overall."""
    sketches = build_daily_buyer_sketches(
        read_table(spark, data_dir, "stored_transactions")
    )
    return estimate_buyers_by_period(
        Warehouse.scratch(spark, "sketches").save(BUYER_SKETCHES, sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction amount percentiles per category and currency."""
    return estimate_amount_percentiles(
        read_table(spark, data_dir, "stored_transactions")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot transaction, customer and product keys in the log, e.g. from a stuck POS terminal or shared account."""
    changes = read_table(spark, data_dir, "txn_changes")
    return find_heavy_hitters(changes, ["transaction_id", "customer_id", "product_id"])


def category_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily sales per category and return the forecasts with actuals."""
    return forecast_category_sales(
        read_table(spark, data_dir, "stored_transactions"), FORECAST_FROM
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return segment_customers(read_table(spark, data_dir, "stored_transactions"))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted purchase probability and actual outcome for the two-month holdout."""
    return predict_repeat_purchases(
        read_table(spark, data_dir, "stored_transactions"), HELD_OUT_FROM, HELD_OUT_TO
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products each customer has not yet bought, flagging those bought in the holdout period."""
    return recommend_products(
        read_table(spark, data_dir, "stored_transactions"), HELD_OUT_FROM
    )


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categories so the affected stored transactions can be included in the totals."""
    return impute_categories(read_table(spark, data_dir, "stored_transactions"))


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's anomaly score relative to its customer, product, hour and payment method."""
    return score_anomalies(read_table(spark, data_dir, "stored_transactions"))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return category_elasticities(read_table(spark, data_dir, "stored_transactions"))


PRICE_ELASTICITY_SQL = """
WITH centered AS (
    SELECT product_category AS category, product_id, currency,
        ln(product_price) - avg(ln(product_price)) OVER cell AS x,
        ln(product_quantity) - avg(ln(product_quantity)) OVER cell AS y
    FROM stored_transactions
    WHERE product_category IS NOT NULL AND product_id IS NOT NULL AND currency IS NOT NULL
        AND isfinite(product_price) AND product_price > 0 AND product_quantity > 0
    WINDOW cell AS (PARTITION BY product_category, product_id, currency)
    QUALIFY min(product_price) OVER cell < max(product_price) OVER cell)
SELECT category, count(DISTINCT (product_id, currency)) AS n_cells, count(*) AS n_transactions,
    round(sum(x * y) / sum(x * x), 6) + 0 AS elasticity
FROM centered GROUP BY ALL"""
