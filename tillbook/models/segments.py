"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.customers import summarize_customers

_RFM_COLUMNS = ("recency_days", "n_transactions", "total_spend")


def segment_customers(
    transactions: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return customer summaries with a `segment`, numbered from 0 in ascending order of centroid spend.

    The features are heavily skewed, so they are log-transformed and standardized before clustering.
    """
    customers = summarize_customers(transactions)
    log_exprs = [f"log1p(greatest({name}, 0))" for name in _RFM_COLUMNS]
    moments = customers.selectExpr(
        *(f"struct(avg({x}) AS mean, stddev_pop({x}) AS spread)" for x in log_exprs)
    ).first()
    if moments[0].mean is None:
        return customers.withColumn("segment", F.lit(0))

    standardized = [
        (F.expr(x) - mean) / std if std else F.lit(0.0)
        for x, (mean, std) in zip(log_exprs, moments)
    ]
    features = customers.withColumn("features", array_to_vector(F.array(*standardized)))
    model = KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.01).fit(features)

    centroid_spends = [
        center[_RFM_COLUMNS.index("total_spend")] for center in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features).select(
        *customers.columns, segment.cast("int").alias("segment")
    )
