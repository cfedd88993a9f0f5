"""Transaction anomaly scores for prioritizing fraud review.

The score is the sum of four surprisal components, each a negative log likelihood in nats:

amount    the total, relative to the customer's typical spend
price     the unit price, relative to the product's typical price in that currency
hour      the hour of day, relative to the shop's peak hour
payment   the payment method, relative to the customer's payment history

Customer and product baselines are leave-one-out, so an outlier can't mask itself by skewing its own
baseline. Short histories are smoothed toward the global averages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import finite_or_null
from tillbook.operators.skew import LookupTable
from tillbook.session import run_concurrently

SCORE_COMPONENTS = ("amount", "price", "hour", "payment")

# Weight of the prior, as a pseudo-count of transactions per customer or product.
_PRIOR_WEIGHT = 3
# Assume prices vary by about 10% until a product's history shows otherwise.
_PRIOR_PRICE_VARIANCE = 0.1**2
# Deviations are modelled with Student's t distribution, whose heavy tails suit monetary amounts.
_DEGREES_OF_FREEDOM = 4


def score_anomalies(transactions: DataFrame) -> DataFrame:
    """Return each transaction's four components, their sum as `anomaly_score`, and the largest as `main_reason`.

    A component is 0 if a missing value prevents computing it.
    """
    features = transactions.select(
        "transaction_id",
        "customer_id",
        "product_id",
        F.expr("struct(customer_id, payment_method) AS habit"),
        F.expr("struct(product_id, currency) AS offer"),
        F.expr("struct(payment_method) AS method"),
        F.hour("transaction_date").alias("hour"),
        _signed_log("total_amount").alias("amount"),
        _signed_log("product_price").alias("price"),
    )
    baselines = [
        (_customer_payment_stats(features), ["habit"]),
        (
            features.filter("product_id IS NOT NULL")
            .groupBy("offer")
            .agg(*_moments("price")),
            ["offer"],
        ),
        (
            features.groupBy("method").agg(F.count("*").alias("n_shop_method")),
            ["method"],
        ),
        (
            features.groupBy("hour").agg(
                F.count("*").alias("n_hour"), *_moments("amount", "shop")
            ),
            ["hour"],
        ),
    ]
    lookups = run_concurrently(
        features.sparkSession, lambda baseline: LookupTable(*baseline), baselines
    )
    for lookup in lookups:
        features = lookup.join_to(features, "left")
    global_stats = (
        lookups[-1]
        .table.selectExpr(
            "sum(n_hour) AS n_rows",
            "max(if(hour IS NULL, NULL, n_hour)) AS n_peak_hour",
            "try_divide(sum(shop_sum), sum(shop_n)) AS mean",
            "try_divide(sum(shop_squares), sum(shop_n)) - mean * mean AS variance",
        )
        .first()
    )

    prior_count = _PRIOR_WEIGHT * F.col("n_shop_method") / F.lit(global_stats.n_rows)
    method_probability = (F.col("n_method") - 1 + prior_count) / (
        F.col("n_customer") - 1 + _PRIOR_WEIGHT
    )
    baseline_price = F.expr("try_divide(price_sum - price, price_n - 1)")
    surprisals = {
        "amount": _deviation_surprisal(
            "amount", F.lit(global_stats.mean), F.lit(global_stats.variance)
        ),
        "price": _deviation_surprisal(
            "price", baseline_price, F.lit(_PRIOR_PRICE_VARIANCE)
        ),
        "hour": F.when(
            F.col("hour").isNotNull(),
            F.ln(F.lit(global_stats.n_peak_hour) / F.col("n_hour")),
        ),
        "payment": F.ln(1 / method_probability),
    }
    scored = features.select(
        "transaction_id",
        "customer_id",
        "product_id",
        *(
            F.greatest(surprisals[name], F.lit(0.0)).alias(f"{name}_surprise")
            for name in SCORE_COMPONENTS
        ),
    )
    reason_structs = ", ".join(
        f"struct({name}_surprise AS surprise, '{name}' AS reason)"
        for name in SCORE_COMPONENTS
    )
    return scored.selectExpr(
        "*",
        " + ".join(f"{name}_surprise" for name in SCORE_COMPONENTS)
        + " AS anomaly_score",
        f"greatest({reason_structs}).reason AS main_reason",
    )


def _signed_log(column: str) -> Column:
    """Apply asinh, a log-like transform that also handles zero and negative amounts (refunds)."""
    return F.asinh(finite_or_null(column))


def _moments(column: str, prefix: str | None = None) -> list[Column]:
    prefix = prefix or column
    return [
        F.expr(f"count({column}) AS {prefix}_n"),
        F.expr(f"sum({column}) AS {prefix}_sum"),
        F.expr(f"sum({column} * {column}) AS {prefix}_squares"),
    ]


def _customer_payment_stats(features: DataFrame) -> DataFrame:
    """Count transactions per customer and payment method, adding each customer's total count and amount moments."""
    with_customer = features.filter("customer_id IS NOT NULL")
    per_method = with_customer.groupBy("habit").agg(
        F.count("*").alias("n_method"), *_moments("amount")
    )
    customer_window = Window.partitionBy("habit.customer_id")
    totals = {
        name: F.sum(name).over(customer_window)
        for name in ("amount_n", "amount_sum", "amount_squares")
    }
    return per_method.withColumns(
        {"n_customer": F.sum("n_method").over(customer_window), **totals}
    )


def _deviation_surprisal(
    column: str, prior_mean: Column, prior_variance: Column
) -> Column:
    """Compute the surprisal of `column` from its group's `_moments`, excluding the current row."""
    weight = F.expr(f"{column}_n - 1 + {_PRIOR_WEIGHT}")
    mean = (F.expr(f"{column}_sum - {column}") + _PRIOR_WEIGHT * prior_mean) / weight
    prior_squares = _PRIOR_WEIGHT * (prior_variance + prior_mean * prior_mean)
    variance = (
        F.expr(f"{column}_squares - {column} * {column}") + prior_squares
    ) / weight - mean * mean
    z_squared = (F.col(column) - mean) ** 2 / F.greatest(variance, F.lit(1e-4))
    return (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(z_squared / _DEGREES_OF_FREEDOM)
