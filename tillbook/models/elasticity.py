"""Price elasticity of demand, estimated by log-log regression with product fixed effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import is_finite


def category_elasticities(transactions: DataFrame) -> DataFrame:
    """Estimate each category's elasticity: the percent change in quantity for a 1% increase in a product's price.

    A cell is a (category, product, currency) group. Only within-cell price variation is used, so
    expensive, low-volume products aren't mistaken for a price effect.
    """
    cell_keys = ["product_category", "product_id", "currency"]
    sales = transactions.dropna(subset=cell_keys).filter(is_finite("product_price"))
    cell_stats = (
        sales.filter("product_price > 0 AND product_quantity > 0")
        .groupBy(*cell_keys)
        .agg(
            F.count("*").alias("n"),
            F.expr("min(product_price) < max(product_price) AS price_varies"),
            F.expr("regr_sxy(ln(product_quantity), ln(product_price)) AS xy"),
            F.expr("regr_sxx(ln(product_quantity), ln(product_price)) AS xx"),
        )
    )
    return (
        cell_stats.filter("price_varies")
        .groupBy(F.col("product_category").alias("category"))
        .agg(
            F.count("*").alias("n_cells"),
            F.sum("n").alias("n_transactions"),
            F.expr("round(try_divide(sum(xy), sum(xx)), 6) AS elasticity"),
        )
    )
