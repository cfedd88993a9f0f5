"""Sales and product reports built from the stored transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics.products import (
    assign_abc_classes,
    rank_monthly_bestsellers,
    compute_price_periods,
)
from tillbook.analytics.sales import (
    compute_brand_shares,
    decompose_sales_change,
    build_sales_cube,
    compute_daily_trend,
    compute_daily_usd_sales,
    compute_sales_by_weekday_hour,
)
from tillbook.analytics.search import search_transactions
from tillbook.plans.shared_sql import STORED_CTE
from tillbook.sources.tables import read_repartitioned, read_table

# Search queries used by the merchandising dashboard.
SAVED_SEARCHES = ("oak", "Steel kitchenware", "folding camping", "CAFÉ mini", "小型")


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sales totals and buyer counts over month, category, currency and payment method."""
    return build_sales_cube(read_table(spark, data_dir, "stored_transactions"))


SALES_CUBE_SQL = f"""
WITH {STORED_CTE}
SELECT grouping(sales_month, category, currency, payment_method)::INTEGER AS rolled_up,
    sales_month, category, currency, payment_method, count(*) AS n_transactions, sum(amount) AS total_sales,
    count(DISTINCT customer_id) AS n_customers
FROM (SELECT *, date_trunc('month', day)::DATE AS sales_month FROM stored)
GROUP BY CUBE (sales_month, category, currency, payment_method) HAVING count(*) > 0"""


def sales_in_base_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily category totals in USD using exchange rates as of the transaction date."""
    transactions = read_table(spark, data_dir, "stored_transactions")
    return compute_daily_usd_sales(
        transactions, read_table(spark, data_dir, "currency_rates")
    )


SALES_IN_BASE_CURRENCY_SQL = f"""
WITH {STORED_CTE},
rated AS (
    SELECT day, category, amount, if(code = 'USD', 1, usd_per_unit) AS rate
    FROM (SELECT *, upper(trim(currency, ' ')) AS code FROM booked)
        ASOF LEFT JOIN (FROM currency_rates WHERE isfinite(usd_per_unit) AND usd_per_unit > 0) r
        ON code = r.currency AND day >= rate_date)
SELECT day AS transaction_date, category, coalesce(sum(amount * rate), 0) AS usd_sales,
    count(rate) AS n_converted, count(*) - count(rate) AS n_unconverted
FROM rated GROUP BY ALL"""


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily sales per category, with a seven-day moving average and month-to-date total."""
    return compute_daily_trend(read_table(spark, data_dir, "stored_transactions"))


DAILY_SALES_TREND_SQL = f"""
WITH {STORED_CTE},
calendar AS (
    SELECT category, unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS today
    FROM (SELECT DISTINCT category, date_trunc('month', day)::DATE AS month FROM booked))
SELECT today AS transaction_date, c.category, sum(if(day = today, amount, 0)) AS total_sales,
    sum(if(day > today - 7, amount, 0)) / 7 AS avg_7d,
    sum(if(last_day(day) = last_day(today), amount, 0)) AS month_to_date
FROM calendar c LEFT JOIN booked b ON b.category = c.category AND day BETWEEN today - 31 AND today
GROUP BY today, c.category"""


def brand_share_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's monthly category share and its month-over-month and year-over-year sales ratios."""
    return compute_brand_shares(read_table(spark, data_dir, "stored_transactions"))


BRAND_SHARE_GROWTH_SQL = f"""
WITH {STORED_CTE},
monthly AS (
    SELECT date_trunc('month', day)::DATE AS sales_month, category, product_brand AS brand,
        round(sum(amount), 2) + 0 AS total_sales
    FROM booked GROUP BY ALL),
compared AS (
    SELECT m.*, sum(m.total_sales) OVER (PARTITION BY m.sales_month, m.category) AS of_category,
        a.total_sales AS month_ago, b.total_sales AS year_ago
    FROM monthly m
    LEFT JOIN monthly a ON a.category = m.category AND a.brand IS NOT DISTINCT FROM m.brand
        AND a.sales_month = m.sales_month - INTERVAL 1 MONTH
    LEFT JOIN monthly b ON b.category = m.category AND b.brand IS NOT DISTINCT FROM m.brand
        AND b.sales_month = m.sales_month - INTERVAL 12 MONTH)
SELECT sales_month, category, brand, total_sales,
    if(of_category >= 0.005, total_sales / of_category, NULL) AS category_share,
    if(month_ago >= 0.005, total_sales / month_ago, NULL) AS vs_prior_month,
    if(year_ago >= 0.005, total_sales / year_ago, NULL) AS vs_prior_year
FROM compared"""


def sales_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's month-over-month sales change into volume, price, and new and lost products."""
    return decompose_sales_change(read_table(spark, data_dir, "stored_transactions"))


SALES_CHANGE_DRIVERS_SQL = """
WITH monthly AS (
    SELECT date_trunc('month', transaction_date)::DATE AS sales_month, product_category AS category, currency,
        product_id, sum(product_quantity) AS units, sum(total_amount) AS sales, sales / units AS price
    FROM stored_transactions
    WHERE transaction_date IS NOT NULL AND product_category IS NOT NULL AND product_id IS NOT NULL
        AND currency IS NOT NULL AND product_quantity > 0 AND isfinite(total_amount)
    GROUP BY 1, 2, 3, 4),
before AS (SELECT * REPLACE ((sales_month + INTERVAL 1 MONTH)::DATE AS sales_month) FROM monthly)
SELECT sales_month, category, currency,
    round(coalesce(sum((m.units - b.units) * b.price), 0), 6) + 0 AS volume_effect,
    round(coalesce(sum((m.price - b.price) * m.units), 0), 6) + 0 AS price_effect,
    round(sum(if(b.units IS NULL, m.sales, 0)), 6) + 0 AS new_sales,
    round(sum(if(m.units IS NULL, b.sales, 0)), 6) + 0 AS lost_sales,
    round(coalesce(sum(m.sales), 0) - coalesce(sum(b.sales), 0), 6) + 0 AS sales_change
FROM monthly m FULL JOIN before b USING (sales_month, category, currency, product_id)
WHERE sales_month <= (SELECT max(sales_month) FROM monthly) GROUP BY ALL"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by weekday and hour, with each group's peak date by transaction count."""
    return compute_sales_by_weekday_hour(
        read_table(spark, data_dir, "stored_transactions")
    )


WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {STORED_CTE},
hours AS (
    SELECT day, hour(transaction_date)::INTEGER AS hour_of_day, count(*) AS n, sum(amount) AS amount
    FROM stored WHERE day IS NOT NULL GROUP BY ALL)
SELECT isodow(day)::INTEGER AS weekday, hour_of_day, sum(n)::BIGINT AS n_transactions, sum(amount) AS total_sales,
    first(day ORDER BY n DESC, day) AS peak_date, max(n) AS peak_transactions
FROM hours GROUP BY ALL"""


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by sales for each category and month."""
    return rank_monthly_bestsellers(read_table(spark, data_dir, "stored_transactions"))


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {STORED_CTE},
monthly AS (
    SELECT date_trunc('month', day)::DATE AS sales_month, category, product_id,
        round(sum(amount), 2) + 0 AS total_sales, sum(coalesce(product_quantity, 0))::BIGINT AS units
    FROM booked WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT sales_month, category,
    (row_number() OVER (PARTITION BY sales_month, category ORDER BY total_sales DESC, product_id))::INTEGER
        AS sales_rank,
    product_id, total_sales, units
FROM monthly QUALIFY sales_rank <= 5"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales and assign ABC classes using cumulative share thresholds of 80% and 95%."""
    return assign_abc_classes(read_table(spark, data_dir, "stored_transactions"))


PRODUCT_ABC_CLASSES_SQL = f"""
WITH {STORED_CTE},
products AS (
    SELECT product_id, round(sum(amount) * 100) AS cents FROM stored WHERE product_id IS NOT NULL
    GROUP BY product_id HAVING cents > 0),
ranked AS (
    SELECT *, row_number() OVER best AS sales_rank, sum(cents) OVER best AS so_far, sum(cents) OVER () AS in_all
    FROM products WINDOW best AS (ORDER BY cents DESC, product_id))
SELECT product_id, cents / 100 AS total_sales, sales_rank, so_far / in_all AS cumulative_share,
    CASE WHEN 5 * (so_far - cents) < 4 * in_all THEN 'A' WHEN 20 * (so_far - cents) < 19 * in_all THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's price periods from its transactions."""
    return compute_price_periods(read_table(spark, data_dir, "stored_transactions"))


PRODUCT_PRICE_HISTORY_SQL = """
WITH sales AS (
    SELECT *, lag(product_price) OVER (PARTITION BY product_id, currency ORDER BY transaction_date, transaction_id)
        AS price_before
    FROM stored_transactions
    WHERE product_id IS NOT NULL AND currency IS NOT NULL AND transaction_date IS NOT NULL
        AND isfinite(product_price) AND product_price > 0),
numbered AS (
    SELECT *, count(*) FILTER (product_price IS DISTINCT FROM price_before)
        OVER (PARTITION BY product_id, currency ORDER BY transaction_date, transaction_id) AS period
    FROM sales)
SELECT product_id, currency, period::INTEGER AS period_no, product_price,
    lag(product_price) OVER (PARTITION BY product_id, currency ORDER BY period) AS previous_price,
    min(transaction_date) AS first_sold, max(transaction_date) AS last_sold, count(*) AS n_transactions
FROM numbered GROUP BY product_id, currency, period, product_price"""


def transaction_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent hits for each saved keyword search, with the count and total sales of all hits."""
    return search_transactions(
        read_repartitioned(spark, data_dir, "stored_transactions"), SAVED_SEARCHES
    )


TRANSACTION_SEARCH_SQL = rf"""
WITH {STORED_CTE},
hits AS (
    SELECT * FROM (SELECT unnest({list(SAVED_SEARCHES)}) AS search_text) JOIN stored ON list_has_all(
        regexp_extract_all(lower(concat_ws(' ', product_name, product_brand, category)), '[\pL\pN]+'),
        regexp_extract_all(lower(search_text), '[\pL\pN]+')))
SELECT search_text,
    (row_number() OVER (search ORDER BY transaction_date DESC NULLS LAST, transaction_id))::INTEGER AS hit_rank,
    transaction_id, product_name, count(*) OVER search AS n_hits, sum(amount) OVER search AS hit_sales
FROM hits WINDOW search AS (PARTITION BY search_text) QUALIFY hit_rank <= 20"""
