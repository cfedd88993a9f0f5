"""Repeat purchase prediction using logistic regression on each customer's purchase history.

The model is trained on features as of one horizon before the prediction period, labelled by whether the
customer purchased within that horizon. No data from the prediction period leaks into training.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.customers import get_valid_purchases
from tillbook.session import truncate_lineage

# Aggregates over a customer's purchase days, where `age` is the number of days before the cutoff.
_FEATURES = (
    "log1p(count_if(age > 0))",
    "log1p(count_if(age BETWEEN 1 AND 60))",
    "log1p(count_if(age BETWEEN 1 AND 180))",
    "log1p(max(age))",
    "sqrt(min(age) FILTER (WHERE age > 0))",
    "try_divide(min(age) FILTER (WHERE age > 0), max(age))",
)


def predict_repeat_purchases(
    transactions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each existing customer's `probability` of purchasing in the period, with the `bought_again` outcome."""
    horizon = last_day - first_day + timedelta(days=1)
    snapshots = truncate_lineage(
        _build_feature_snapshots(
            transactions, [first_day - horizon, first_day], horizon
        )
    )
    snapshots = snapshots.withColumn("features", array_to_vector("features"))
    training = snapshots.filter(F.col("cutoff") < first_day).selectExpr(
        "features", "double(bought_again) AS label"
    )
    current_snapshot = snapshots.filter(F.col("cutoff") == first_day)

    n_customers, n_repeat_buyers = training.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < n_repeat_buyers < n_customers:
        model = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4).fit(training)
        scored = model.transform(current_snapshot).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        scored = current_snapshot.withColumn(
            "probability", F.lit((n_repeat_buyers + 1) / (n_customers + 2))
        )
    return scored.select("customer_id", "n_before", "probability", "bought_again")


def _build_feature_snapshots(
    transactions: DataFrame, cutoffs: list[date], horizon: timedelta
) -> DataFrame:
    """Build features for existing customers as of each cutoff, labelled by whether they purchase within `horizon`."""
    purchases = get_valid_purchases(transactions)
    purchase_days = purchases.groupBy(
        "customer_id", F.expr("date(transaction_date) AS day")
    ).count()
    return (
        purchase_days.withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .withColumn("age", F.datediff("cutoff", "day"))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.expr("sum(if(age > 0, count, 0)) AS n_before"),
            F.expr(f"any(age <= 0 AND age > -{horizon.days}) AS bought_again"),
            F.expr(f"array({', '.join(_FEATURES)}) AS features"),
        )
        .filter("n_before > 0")
    )
