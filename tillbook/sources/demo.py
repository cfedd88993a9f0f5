"""Synthetic sales data for running the jobs without a live source."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Possible values for the categorical columns of demo transactions.
CHOICES = {
    "product_id": [
        "product1",
        "product2",
        "product3",
        "product4",
        "product5",
        "product6",
    ],
    "product_name": ["laptop", "mobile", "tablet", "watch", "headphone", "speaker"],
    "product_category": [
        "electronic",
        "fashion",
        "grocery",
        "home",
        "beauty",
        "sports",
    ],
    "product_brand": ["apple", "samsung", "oneplus", "mi", "boat", "sony"],
    "currency": ["USD", "GBP"],
    "payment_method": ["credit_card", "debit_card", "online_transfer"],
}
PRICE_RANGE = (10, 1000)
QUANTITY_RANGE = (1, 10)
EVENT_INTERVAL_SECONDS = 5


def generate_demo_outbox(
    spark: SparkSession, n_rows: int, start_time: datetime, seed: int = 0
) -> DataFrame:
    """Generate `n_rows` transactions without totals, deterministically from `seed` and the row number."""

    def random_int(column: str, low: int, high: int) -> Column:
        return (
            F.pmod(F.xxhash64(F.lit(seed), F.lit(column), "id"), F.lit(high - low + 1))
            + low
        )

    digest = F.md5(F.concat_ws("/", F.lit(seed), "id"))
    min_price, max_price = PRICE_RANGE
    return spark.range(n_rows).select(
        F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
        ).alias("transaction_id"),
        *(
            F.element_at(
                F.lit(values), random_int(name, 1, len(values)).cast("int")
            ).alias(name)
            for name, values in CHOICES.items()
        ),
        (random_int("product_price", 100 * min_price, 100 * max_price) / 100).alias(
            "product_price"
        ),
        random_int("product_quantity", *QUANTITY_RANGE)
        .cast("int")
        .alias("product_quantity"),
        F.concat(
            F.lit("shopper"), random_int("customer_id", 1, max(1, n_rows // 10))
        ).alias("customer_id"),
        F.expr(
            f"timestamp_ntz'{start_time.isoformat()}' + id * INTERVAL {EVENT_INTERVAL_SECONDS} SECONDS"
        ).alias("transaction_date"),
    )
