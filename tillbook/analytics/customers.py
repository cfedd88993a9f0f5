"""Customer analytics: recency, frequency and monetary (RFM) scores, cohort retention and sessionization."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import month_number, month_of
from tillbook.functions.money import sales_amount, round_to_cents
from tillbook.operators.quantiles import exact_quantiles
from tillbook.operators.runs import number_runs
from tillbook.session import truncate_lineage

# Metric expression for each score, signed so that higher is better.
_RFM_METRICS = {
    "r_score": "-recency_days",
    "f_score": "n_transactions",
    "m_score": "total_spend",
}


def get_valid_purchases(transactions: DataFrame) -> DataFrame:
    """Return transactions with a non-null customer and date, adding an `amount` column."""
    valid_df = transactions.filter(
        "customer_id IS NOT NULL AND transaction_date IS NOT NULL"
    )
    return valid_df.withColumn("amount", sales_amount())


def summarize_customers(transactions: DataFrame) -> DataFrame:
    """Return each customer's transaction count, spend and recency in days, relative to the latest purchase overall."""
    customers = truncate_lineage(
        get_valid_purchases(transactions)
        .groupBy("customer_id")
        .agg(
            F.expr("date(max(transaction_date)) AS last_day"),
            F.count("*").alias("n_transactions"),
            round_to_cents(F.sum("amount")).alias("total_spend"),
        )
    )
    latest_epoch_day = customers.selectExpr("unix_date(max(last_day))").first()[0] or 0
    return customers.selectExpr(
        "customer_id",
        f"{latest_epoch_day} - unix_date(last_day) AS recency_days",
        "n_transactions",
        "total_spend",
    )


def compute_rfm_scores(transactions: DataFrame, n_buckets: int = 5) -> DataFrame:
    """Return customer summaries with RFM scores from 1 to `n_buckets`.

    Scores reflect the share of customers with a strictly lower metric. That share is at least j / `n_buckets`
    exactly when the metric exceeds that quantile, so a few exact quantiles replace three global rankings.
    """
    customers = summarize_customers(transactions)
    metrics = customers.selectExpr(
        "stack({}, {}) AS (score, merit)".format(
            len(_RFM_METRICS),
            ", ".join(
                f"'{score}', double({metric})" for score, metric in _RFM_METRICS.items()
            ),
        )
    )
    quantiles = {f"step_{j}": Fraction(j, n_buckets) for j in range(1, n_buckets)}
    thresholds = {
        row.score: [row[q] for q in quantiles]
        for row in exact_quantiles(metrics, ["score"], "merit", quantiles).collect()
    }
    scores = {
        score: sum(
            (
                (F.expr(metric) > threshold).cast("int")
                for threshold in thresholds.get(score, [])
            ),
            F.lit(1),
        )
        for score, metric in _RFM_METRICS.items()
    }
    return customers.withColumns(scores)


def compute_monthly_cohorts(transactions: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales for cohorts defined by month of first purchase."""
    # Aggregate to one row per customer and month, so the number of months bounds the window partitions below.
    customer_months = (
        get_valid_purchases(transactions)
        .groupBy("customer_id", month_of("transaction_date").alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohorts = (
        customer_months.groupBy(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("n_active"), F.sum("amount").alias("total_sales"))
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_month"))
        )
    )
    return cohorts.selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "n_active",
        "n_active / cohort_size AS retention",
        "total_sales",
    )


def sessionize_transactions(
    transactions: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Aggregate each customer's transactions into sessions, split at inactivity gaps longer than `max_gap`."""
    order_cols = ["transaction_date", "transaction_id"]
    purchases = get_valid_purchases(transactions).select(
        "customer_id", *order_cols, "product_id", "amount"
    )
    gap_exceeded = F.expr("transaction_date - previous.transaction_date") > max_gap
    return (
        number_runs(
            purchases, ["customer_id"], order_cols, "transaction_date", gap_exceeded
        )
        .groupBy("customer_id", "run_no")
        .agg(
            F.min("transaction_date").alias("session_start"),
            F.max("transaction_date").alias("session_end"),
            F.count("*").alias("n_transactions"),
            F.count_distinct("product_id").alias("n_products"),
            F.sum("amount").alias("total_sales"),
        )
        .drop("run_no")
    )
