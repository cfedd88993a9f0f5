"""Daily sales forecast per category, from shop-wide weekday seasonality and trend and the category's sales share.

All three are estimated over the full history with exponentially decaying weights. They use medians, so a single
promotion day or mistyped price doesn't distort the forecast. Seasonality and trend are pooled across categories
because small categories have too few sales to estimate their own.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.totals import CATEGORY
from tillbook.operators.versions import to_booked_sales
from tillbook.session import truncate_lineage

# Lag, in weeks, over which growth is measured.
GROWTH_WEEKS = 13


def forecast_category_sales(
    transactions: DataFrame,
    first_day: date,
    n_days: int = 28,
    shop_half_life: float = 91,
    share_half_life: float = 42,
) -> DataFrame:
    """Return `forecast_sales` and `actual_sales` for `n_days` from `first_day`, training only on earlier days.

    Half-lives are in days: `shop_half_life` applies to seasonality and trend, `share_half_life` to category shares.
    """
    daily_sales = truncate_lineage(_gap_filled_sales(transactions, first_day, n_days))
    shop_sales = (
        daily_sales.filter("day_no < 0")
        .groupBy("weekday", "day_no")
        .agg(F.sum("sales").alias("sales"))
    )
    trend = F.exp(_daily_growth_rate(shop_sales, shop_half_life) * F.col("day_no"))
    baseline = _decay_weighted_median(F.try_divide("sales", trend), shop_half_life)
    weekday_baselines = shop_sales.groupBy("weekday").agg(baseline.alias("usual"))

    shop_forecast = F.greatest("usual", F.lit(0.0)) * trend
    share = _decay_weighted_median(
        F.when(F.expr("day_no < 0"), F.try_divide("sales", shop_forecast)),
        share_half_life,
    )
    return (
        daily_sales.join(F.broadcast(weekday_baselines), "weekday", "left")
        .withColumn(
            "forecast", shop_forecast * share.over(Window.partitionBy("category"))
        )
        .filter("day_no >= 0")
        .selectExpr(
            *CATEGORY.key,
            "greatest(forecast, 0) AS forecast_sales",
            "sales AS actual_sales",
        )
    )


def _decay_weighted_median(value: Column, half_life: float) -> Column:
    """Build an exponentially weighted median aggregate. Weights are integers, with a minimum of 1 for the oldest days."""
    return F.percentile(
        value, 0.5, F.expr(f"1 + bigint(1e12 * pow(0.5, abs(day_no) / {half_life}))")
    )


def _gap_filled_sales(
    transactions: DataFrame, first_day: date, n_days: int
) -> DataFrame:
    """Return zero-filled daily `sales` per category, starting from its first sale.

    Only categories seen before `first_day` are included. `day_no` is 0 on `first_day`.
    """
    sales = truncate_lineage(
        to_booked_sales(transactions)
        .groupBy(*CATEGORY.key)
        .agg(F.sum("amount").alias("sales"))
    )
    return (
        sales.filter(F.col("transaction_date") < first_day)
        .groupBy("category")
        .agg(F.min("transaction_date").alias("first_sold"))
        .withColumn(
            "transaction_date",
            F.explode(
                F.sequence("first_sold", F.lit(first_day + timedelta(n_days - 1)))
            ),
        )
        .join(sales, list(CATEGORY.key), "left")
        .selectExpr(
            *CATEGORY.key,
            "weekday(transaction_date) AS weekday",
            "coalesce(sales, 0) AS sales",
        )
        .withColumn("day_no", F.datediff("transaction_date", F.lit(first_day)))
    )


def _daily_growth_rate(shop_sales: DataFrame, half_life: float) -> float:
    """Estimate daily log growth against the same weekday `GROWTH_WEEKS` earlier, or 0 if the history is too short."""
    log_sales = F.when(F.col("sales") > 0, F.ln("sales"))
    log_growth = log_sales - F.lag(log_sales, GROWTH_WEEKS).over(
        Window.partitionBy("weekday").orderBy("day_no")
    )
    median = (
        shop_sales.withColumn("rise", log_growth)
        .agg(_decay_weighted_median(F.col("rise"), half_life))
        .first()[0]
    )
    return (median or 0.0) / (7 * GROWTH_WEEKS)
