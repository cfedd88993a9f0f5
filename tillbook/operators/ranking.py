"""Latest-row and top-k selection per group. Both reduce rows map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "seq", **extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest `order_by` for each key, nulls included, plus `extra_aggs`."""
    values_sql = ", ".join(name for name in df.columns if name not in keys)
    aggregates = (agg.alias(name) for name, agg in extra_aggs.items())
    latest = df.groupBy(*keys).agg(
        F.expr(f"max_by(struct({values_sql}), {order_by}) AS _latest"), *aggregates
    )
    return latest.selectExpr(*keys, "_latest.*", *extra_aggs)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based row number in `rank_col`.

    Spark optimizes the filter into a window group limit that each task applies before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= k
    )
