"""Sales reports over the stored transactions. Amounts are summed without currency conversion unless noted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import month_number, month_of
from tillbook.functions.money import HALF_CENT, is_finite, sales_amount, round_to_cents
from tillbook.operators.ordered import OrderedGroups, GroupAggregate, RunningSum
from tillbook.operators.totals import CATEGORY
from tillbook.operators.versions import to_booked_sales

CUBE_DIMENSIONS = ("sales_month", "category", "currency", "payment_method")

# Each transaction can add up to 16 groups to a task's aggregation hash tables.
_CUBE_ROWS_PER_TASK = 100_000


def compute_running_category_totals(records: DataFrame) -> DataFrame:
    """Return the running category total after each distinct record, dated by the category's first arrival."""
    sales = records.filter("product_category IS NOT NULL").select(
        "seq",
        F.col("product_category").alias("category"),
        sales_amount().alias("amount"),
        "arrived_at",
    )
    running_totals = OrderedGroups(sales, ["category"], ["seq"]).distinct(
        sales,
        total_sales=RunningSum("amount"),
        first=GroupAggregate(F.min, F.struct("seq", "arrived_at")),
    )
    return running_totals.selectExpr(
        "seq", "date(first.arrived_at) AS transaction_date", "category", "total_sales"
    )


def _repartition_by_customer(df: DataFrame, n_transactions: int) -> DataFrame:
    """Repartition by customer, scaling the partition count to keep task size stable as the table grows.

    Spark would size partitions by input bytes, before the rows are exploded, so it only chooses the count
    when all rows fit in one task. Skew is bounded: no customer has more groups than the cube has rows.
    """
    n_partitions = -(-n_transactions // _CUBE_ROWS_PER_TASK)
    if n_partitions < 2:
        return df.repartition("customer_id")
    return df.repartition(
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism),
        "customer_id",
    )


def build_sales_cube(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction counts, sales and exact distinct buyers for all 16 grouping sets of `CUBE_DIMENSIONS`.

    `rolled_up` is a bitmask of the omitted dimensions, with the first dimension as the most significant bit.
    A plain cube would shuffle 16 copies of the data to count distinct buyers. Repartitioning by customer
    first keeps the rollup within each partition, so only the aggregated counts are shuffled afterward.
    """
    sum_aggs = [
        F.sum("n_transactions").alias("n_transactions"),
        F.sum("total_sales").alias("total_sales"),
    ]
    base_totals = transactions.groupBy(
        "customer_id",
        month_of("transaction_date").alias("sales_month"),
        F.col("product_category").alias("category"),
        "currency",
        "payment_method",
    ).agg(
        F.count("*").alias("n_transactions"), F.sum(sales_amount()).alias("total_sales")
    )
    bits = {
        name: 1 << position for position, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    return (
        _repartition_by_customer(base_totals, transactions.count())
        .selectExpr("*", f"explode(sequence(0, {sum(bits.values())})) AS rolled_up")
        .withColumns(
            {
                name: F.expr(f"if(rolled_up & {bit} = 0, {name}, NULL)")
                for name, bit in bits.items()
            }
        )
        .groupBy("customer_id", "rolled_up", *CUBE_DIMENSIONS)
        .agg(*sum_aggs)
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(*sum_aggs, F.count("customer_id").alias("n_customers"))
    )


def compute_daily_usd_sales(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert daily category sales to USD using the latest valid exchange rate on or before each day."""
    sales = (
        to_booked_sales(transactions, "currency")
        .groupBy(*CATEGORY.key, "currency")
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("n"))
        .withColumn("currency", F.upper(F.trim("currency")))
    )
    valid_rates = rates.filter(is_finite("usd_per_unit")).filter("usd_per_unit > 0")
    # As-of join: union the rates with the daily totals, then forward-fill the rate within each currency.
    timeline = sales.unionByName(
        valid_rates.withColumnRenamed("rate_date", "transaction_date"),
        allowMissingColumns=True,
    )
    rate_window = Window.partitionBy("currency").orderBy("transaction_date")
    rate = F.when(F.col("currency") == "USD", 1.0).otherwise(
        F.last("usd_per_unit", ignorenulls=True).over(rate_window)
    )
    return (
        timeline.withColumn("rate", rate)
        .filter("n IS NOT NULL")
        .groupBy(*CATEGORY.key)
        .agg(
            F.expr("coalesce(sum(amount * rate), 0) AS usd_sales"),
            F.expr("sum(if(rate IS NULL, 0, n)) AS n_converted"),
            F.expr("sum(if(rate IS NULL, n, 0)) AS n_unconverted"),
        )
    )


def compute_daily_trend(transactions: DataFrame) -> DataFrame:
    """Compute daily category sales with a 7-day moving average and a month-to-date total.

    Missing days are zero-filled within each month in which the category had sales.
    """
    daily_sales = (
        to_booked_sales(transactions)
        .groupBy(*CATEGORY.key)
        .agg(F.sum("amount").alias("amount"))
    )
    gap_filled = (
        daily_sales.repartition("category")
        .groupBy("category", month_of("transaction_date").alias("month"))
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(transaction_date, amount))) AS sold"
            )
        )
        .selectExpr(
            "*", "explode(sequence(month, last_day(month))) AS transaction_date"
        )
        .selectExpr(
            "transaction_date",
            "category",
            "month",
            "coalesce(sold[transaction_date], 0) AS total_sales",
        )
    )
    rolling_7d_window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(-6, 0)
    )
    mtd_window = Window.partitionBy("category", "month").orderBy("transaction_date")
    return gap_filled.select(
        *CATEGORY.key,
        "total_sales",
        (F.sum("total_sales").over(rolling_7d_window) / 7).alias("avg_7d"),
        F.sum("total_sales").over(mtd_window).alias("month_to_date"),
    )


def compute_brand_shares(transactions: DataFrame) -> DataFrame:
    """Compute each brand's monthly share of category sales, with month-over-month and year-over-year sales ratios."""
    monthly_sales = (
        to_booked_sales(transactions, F.col("product_brand").alias("brand"))
        .groupBy(month_of("transaction_date").alias("sales_month"), "category", "brand")
        .agg(round_to_cents(F.sum("amount")).alias("total_sales"))
    )
    brand_window = Window.partitionBy("category", "brand").orderBy(
        month_number("sales_month")
    )

    def compute_sales_ratio(divisor: Column) -> Column:
        return F.when(divisor >= HALF_CENT, F.try_divide("total_sales", divisor))

    return monthly_sales.withColumns(
        {
            "category_share": compute_sales_ratio(
                F.sum("total_sales").over(Window.partitionBy("sales_month", "category"))
            ),
            "vs_prior_month": compute_sales_ratio(
                F.max("total_sales").over(brand_window.rangeBetween(-1, -1))
            ),
            "vs_prior_year": compute_sales_ratio(
                F.max("total_sales").over(brand_window.rangeBetween(-12, -12))
            ),
        }
    )


def compute_sales_by_weekday_hour(transactions: DataFrame) -> DataFrame:
    """Compute transaction counts, sales and the peak date by count for each weekday (1 is Monday) and hour."""
    hourly_sales = (
        transactions.filter("transaction_date IS NOT NULL")
        .groupBy(
            F.expr("date(transaction_date) AS day"),
            F.expr("hour(transaction_date) AS hour_of_day"),
        )
        .agg(F.count("*").alias("n"), F.sum(sales_amount()).alias("amount"))
    )
    return hourly_sales.groupBy(
        F.expr("weekday(day) + 1 AS weekday"), "hour_of_day"
    ).agg(
        F.sum("n").alias("n_transactions"),
        F.sum("amount").alias("total_sales"),
        F.expr("min_by(day, struct(-n, day)) AS peak_date"),
        F.max("n").alias("peak_transactions"),
    )


def decompose_sales_change(transactions: DataFrame) -> DataFrame:
    """Compute a price-volume decomposition of the month-over-month sales change per category and currency.

    Products sold in both months contribute a `volume_effect` at the prior month's price and a `price_effect`
    on the current month's units. Other products contribute `new_sales` or `lost_sales`. Refunds and sales
    without a finite total are excluded.
    """
    keys = ["sales_month", "category", "currency"]
    sales = transactions.filter(
        is_finite("total_amount") & (F.col("product_quantity") > 0)
    ).select(
        month_of("transaction_date").alias("sales_month"),
        F.col("product_category").alias("category"),
        *("currency", "product_id", "product_quantity", "total_amount"),
    )
    sales = sales.dropna()
    latest_month = F.lit(sales.agg(F.max("sales_month")).first()[0]).cast("date")
    # Emit each product-month twice: as the current period, and as the prior period of the following month.
    periods_expr = "stack(2, sales_month, true, add_months(sales_month, 1), false) AS (compared_in, is_later)"
    products = (
        sales.groupBy(*keys, "product_id")
        .agg(
            F.sum("product_quantity").alias("units"),
            F.sum("total_amount").alias("sales"),
        )
        .selectExpr("*", periods_expr)
        .withColumn("sales_month", F.col("compared_in"))
        .filter(F.col("sales_month") <= latest_month)
        .groupBy(*keys, "product_id")
        .agg(
            *(
                F.expr(f"max(if(is_later, {name}, NULL)) AS {name}")
                for name in ("units", "sales")
            ),
            *(
                F.expr(f"max(if(is_later, NULL, {name})) AS {name}_before")
                for name in ("units", "sales")
            ),
        )
    )
    effects = {
        "volume_effect": "(units - units_before) * (sales_before / units_before)",
        "price_effect": "(sales / units - sales_before / units_before) * units",
        "new_sales": "if(units_before IS NULL, sales, NULL)",
        "lost_sales": "if(units IS NULL, sales_before, NULL)",
        "sales_change": "coalesce(sales, 0) - coalesce(sales_before, 0)",
    }
    sum_aggs = (
        F.expr(f"round(coalesce(sum({effect}), 0), 6) AS {name}")
        for name, effect in effects.items()
    )
    return products.groupBy(*keys).agg(*sum_aggs)
