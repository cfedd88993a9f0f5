"""Customer and market basket reports built from the stored transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics.baskets import (
    find_affinity_groups,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from tillbook.analytics.customers import (
    compute_monthly_cohorts,
    compute_rfm_scores,
    sessionize_transactions,
)
from tillbook.plans.shared_sql import STORED_CTE
from tillbook.sources.tables import read_table

_PURCHASES = f"{STORED_CTE}, purchases AS (FROM stored WHERE customer_id IS NOT NULL AND day IS NOT NULL)"

_BASKETS = f"""{_PURCHASES},
items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, day) AS basket, product_id
    FROM purchases WHERE customer_id != 'guest' AND product_id IS NOT NULL),
products AS (SELECT product_id, count(*) AS n FROM items GROUP BY ALL),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both, pa.n AS n_a, pb.n AS n_b
    FROM items a JOIN items b ON a.basket = b.basket AND a.product_id < b.product_id
        JOIN products pa ON pa.product_id = a.product_id JOIN products pb ON pb.product_id = b.product_id
    GROUP BY ALL HAVING count(*) >= 2)"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return compute_rfm_scores(read_table(spark, data_dir, "stored_transactions"))


CUSTOMER_RFM_SCORES_SQL = f"""
WITH {_PURCHASES},
customers AS (
    SELECT customer_id, (max(max(day)) OVER () - max(day))::INTEGER AS recency_days, count(*) AS n_transactions,
        round(sum(amount), 2) + 0 AS total_spend
    FROM purchases GROUP BY customer_id)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY n_transactions) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM customers"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    return compute_monthly_cohorts(read_table(spark, data_dir, "stored_transactions"))


COHORT_RETENTION_SQL = f"""
WITH {_PURCHASES},
members AS (
    SELECT customer_id, date_trunc('month', min(day))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', min(day))) AS cohort_size
    FROM purchases GROUP BY customer_id)
SELECT cohort_month, date_diff('month', cohort_month, day)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS n_active, count(DISTINCT customer_id) / cohort_size AS retention,
    sum(amount) AS total_sales
FROM purchases JOIN members USING (customer_id) GROUP BY 1, 2, 3"""


def purchase_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's transactions, splitting on inactivity gaps longer than 30 minutes."""
    return sessionize_transactions(read_table(spark, data_dir, "stored_transactions"))


PURCHASE_SESSIONS_SQL = f"""
WITH {_PURCHASES},
flagged AS (
    SELECT *, transaction_date - INTERVAL 30 MINUTE
        > lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS paused
    FROM purchases),
numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS session
    FROM flagged)
SELECT customer_id, min(transaction_date) AS session_start, max(transaction_date) AS session_end,
    count(*) AS n_transactions, count(DISTINCT product_id) AS n_products, sum(amount) AS total_sales
FROM numbered GROUP BY customer_id, session"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought by a customer on the same day, with confidence and lift, for cross-selling."""
    return find_frequent_pairs(read_table(spark, data_dir, "stored_transactions"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_BASKETS}
SELECT product_a, product_b, n_both, n_both / n_a AS confidence_ab, n_both / n_b AS confidence_ba,
    n_both * (SELECT max(basket) FROM items) / (n_a * n_b) AS lift
FROM pairs"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more products as candidates for bundles."""
    return find_frequent_itemsets(read_table(spark, data_dir, "stored_transactions"))


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE {_BASKETS},
held AS (
    SELECT basket, [product_id] AS products FROM items
    UNION ALL
    SELECT basket, list_append(held.products, product_id) AS grown FROM held JOIN items USING (basket)
    WHERE product_id > held.products[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT greatest(2, ceil(max(basket) / 5000)) FROM items))
SELECT products, len(products)::INTEGER AS set_size, count(*) AS n_baskets
FROM held WHERE len(products) >= 2 GROUP BY ALL"""


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into the connected components of the co-purchase graph."""
    return find_affinity_groups(read_table(spark, data_dir, "stored_transactions"))


PRODUCT_AFFINITY_GROUPS_SQL = f"""
WITH RECURSIVE {_BASKETS},
links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM pairs WHERE 50 * n_both >= n_a + n_b - n_both),
reached AS (
    SELECT product_id, product_id AS here FROM products
    UNION SELECT product_id, there FROM reached JOIN links USING (here))
SELECT product_id, min(here) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""
