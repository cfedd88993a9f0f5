"""Maintenance pipelines that merge a batch into copies of the stored tables, or audit and repair those tables."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics.audits import (
    profile_columns,
    find_iqr_outliers,
    match_refunds,
    find_duplicate_charges,
    find_total_mismatches,
)
from tillbook.functions.clock import month_of
from tillbook.functions.money import round_to_cents
from tillbook.jobs.merges import (
    INCREMENTAL_TOTALS,
    LAST_MERGE,
    MERGED_TRANSACTIONS,
    REFRESHED_TOTALS,
    add_net_sales,
    merge_into_ledger,
    refresh_touched_totals,
    initialize_target,
    upsert_records,
)
from tillbook.jobs.repair import repair_totals
from tillbook.ledger import Ledger
from tillbook.operators.totals import CATEGORY
from tillbook.operators.versions import to_booked_sales
from tillbook.plans.shared_sql import (
    CHANGES_CTE,
    LEVEL_KEY,
    STORED_CTE,
    STORED_LEVELS_CTE,
    VERSIONS_CTE,
    TRANSACTION_COLUMNS_SQL,
    compare_stored_levels_sql,
    postings_sql,
)
from tillbook.schemas import TEXT_COLUMNS, TRANSACTION_TYPES
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.tables import read_stored_totals, read_table

_FITS_TABLES = f"""transaction_id IS NOT NULL AND product_category IS NOT NULL
    AND greatest({", ".join(f"length({name})" for name in TEXT_COLUMNS)}) <= 255"""


def upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change records into a copy of the stored transactions and return it with each row's `action`."""
    warehouse = Warehouse.scratch(spark, "upsert")
    initialize_target(
        warehouse,
        MERGED_TRANSACTIONS,
        read_table(spark, data_dir, "stored_transactions"),
    )
    upsert_records(read_table(spark, data_dir, "txn_changes"), warehouse)
    return warehouse.read(MERGED_TRANSACTIONS)


UPSERT_MERGE_SQL = f"""
WITH newest AS (
    SELECT {TRANSACTION_COLUMNS_SQL} FROM txn_changes WHERE {_FITS_TABLES}
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1)
SELECT *, 'updated' AS action FROM newest SEMI JOIN stored_transactions USING (transaction_id)
UNION ALL SELECT *, 'inserted' FROM newest ANTI JOIN stored_transactions USING (transaction_id)
UNION ALL SELECT {TRANSACTION_COLUMNS_SQL}, 'kept' FROM stored_transactions ANTI JOIN newest USING (transaction_id)"""


def additive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the change records' net sales exactly once to a copy of the stored category totals and return it."""
    warehouse = Warehouse.scratch(spark, "additive")
    initialize_target(
        warehouse,
        INCREMENTAL_TOTALS,
        read_table(spark, data_dir, "stored_category_totals"),
    )
    changes_df, stored_df = (
        read_table(spark, data_dir, name)
        for name in ("txn_changes", "stored_transactions")
    )
    add_net_sales(changes_df, stored_df, warehouse)
    return warehouse.read(INCREMENTAL_TOTALS).withColumns(
        {name: round_to_cents(name) for name in ("net_change", "total_sales")}
    )


ADDITIVE_MERGE_SQL = f"""
WITH {VERSIONS_CTE},
net AS (SELECT transaction_date, category, sum(delta) AS delta FROM ({postings_sql("versions")}) GROUP BY ALL)
SELECT transaction_date, category, s.total_sales AS stored_sales, round(coalesce(delta, 0), 2) + 0 AS net_change,
    round(if(s.category IS NULL, 0, s.total_sales) + coalesce(delta, 0), 2) + 0 AS total_sales
FROM stored_category_totals s FULL JOIN net USING (transaction_date, category)"""


def overwrite_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the groups affected by the change records in a copy of the stored category totals and return it."""
    warehouse = Warehouse.scratch(spark, "overwrite")
    initialize_target(
        warehouse,
        REFRESHED_TOTALS,
        read_table(spark, data_dir, "stored_category_totals"),
    )
    changes_df, stored_df = (
        read_table(spark, data_dir, name)
        for name in ("txn_changes", "stored_transactions")
    )
    refresh_touched_totals(changes_df, stored_df, warehouse)
    return warehouse.read(REFRESHED_TOTALS)


OVERWRITE_MERGE_SQL = f"""
WITH {CHANGES_CTE}, {STORED_CTE},
versions AS (
    SELECT day, category, if(is_current, amount, 0) AS amount, true AS touches FROM changes
    UNION ALL SELECT day, category, 0, true FROM booked SEMI JOIN changes USING (transaction_id)
    UNION ALL SELECT day, category, amount, false FROM booked ANTI JOIN changes USING (transaction_id)),
touched AS (
    SELECT day AS transaction_date, category, sum(amount) AS fresh FROM versions
    GROUP BY ALL HAVING bool_or(touches))
SELECT transaction_date, category, coalesce(fresh, s.total_sales) AS total_sales,
    CASE WHEN fresh IS NULL THEN 'kept' WHEN s.category IS NULL THEN 'inserted' ELSE 'overwritten' END AS action
FROM stored_category_totals s FULL JOIN touched USING (transaction_date, category)"""


def chained_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge monthly batches in order into copies of the four stored tables and return the totals after each batch."""
    ledger = Ledger(Warehouse.scratch(spark, "chained"))
    ledger.adopt(
        read_table(spark, data_dir, "stored_transactions"),
        read_stored_totals(spark, data_dir),
    )
    changes_df = read_table(spark, data_dir, "txn_changes")
    snapshots = []
    for (month,) in sorted(
        changes_df.select(month_of("arrived_at")).distinct().collect()
    ):
        ledger = Ledger(Warehouse(spark, ledger.warehouse.path))
        start = f"timestamp_ntz'{month.isoformat()}'"
        merge_into_ledger(
            changes_df.filter(
                f"arrived_at >= {start} AND arrived_at < {start} + INTERVAL 1 MONTH"
            ),
            ledger,
        )
        snapshots.append(_snapshot_totals(ledger, month))
    return (
        reduce(DataFrame.union, snapshots)
        if snapshots
        else _snapshot_totals(ledger, None).filter("false")
    )


def _snapshot_totals(ledger: Ledger, month: date | None) -> DataFrame:
    key = list(CATEGORY.key)
    counts_df = (
        to_booked_sales(ledger.transactions())
        .groupBy(*key)
        .agg(F.count("*").alias("n_transactions"))
    )
    totals_df = (
        ledger.totals(CATEGORY)
        .join(ledger.warehouse.read(LAST_MERGE), key, "left")
        .join(counts_df, key, "left")
    )
    return totals_df.fillna(0, ["n_inserted", "n_updated", "n_transactions"]).select(
        F.lit(month).cast("date").alias("batch_month"),
        *key,
        round_to_cents("total_sales").alias("total_sales"),
        "n_inserted",
        "n_updated",
        F.expr("n_transactions - n_inserted - n_updated AS n_kept"),
    )


CHAINED_BATCH_MERGE_SQL = f"""
WITH {CHANGES_CTE}, {STORED_CTE},
batches AS (SELECT DISTINCT date_trunc('month', arrived_at)::DATE AS batch_month FROM txn_changes),
versions AS (
    SELECT *, lead(came) OVER (PARTITION BY transaction_id ORDER BY came, seq) AS went,
        min(came) OVER (PARTITION BY transaction_id) AS first_came
    FROM (
        SELECT transaction_id, date_trunc('month', arrived_at)::DATE AS came, seq, day, category, amount
        FROM changes WHERE {_FITS_TABLES}
        UNION ALL SELECT transaction_id, DATE '-infinity', NULL, day, category, amount FROM stored)),
so_far AS (
    SELECT *, (went <= batch_month) IS NOT TRUE AS stands, seq IS NULL AS was_stored
    FROM batches JOIN versions ON came <= batch_month WHERE day IS NOT NULL AND category IS NOT NULL),
facts AS (
    SELECT batch_month, day, category, amount * (stands::INTEGER - was_stored::INTEGER) AS amount,
        NOT (stands AND was_stored) AS is_listed,
        CASE WHEN NOT stands THEN NULL WHEN came < batch_month THEN 'kept'
            WHEN first_came = came THEN 'inserted' ELSE 'updated' END AS action
    FROM so_far
    UNION ALL SELECT batch_month, transaction_date, category, total_sales, true, NULL
    FROM batches, stored_category_totals)
SELECT batch_month, day AS transaction_date, category,
    if(bool_or(amount IS NULL), NULL, round(sum(amount), 2) + 0) AS total_sales,
    count(*) FILTER (action = 'inserted') AS n_inserted, count(*) FILTER (action = 'updated') AS n_updated,
    count(*) FILTER (action = 'kept') AS n_kept
FROM facts GROUP BY ALL HAVING bool_or(is_listed)"""


def totals_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write repaired copies of the three stored totals tables and return each group's reconciliation status."""
    transactions_df = read_table(spark, data_dir, "stored_transactions")
    return repair_totals(
        transactions_df,
        read_stored_totals(spark, data_dir),
        Warehouse.scratch(spark, "repaired"),
    )


TOTALS_REPAIR_SQL = f"""
WITH {STORED_CTE}, {STORED_LEVELS_CTE}
SELECT {", ".join(LEVEL_KEY)}, stored_sales, round(coalesce(summed, 0), 2) + 0 AS true_sales,
    CASE WHEN NOT is_stored THEN 'missing' WHEN isfinite(stored_sales) IS NOT TRUE THEN 'poisoned'
        WHEN abs(stored_sales - true_sales) <= 0.005 THEN 'ok' WHEN summed IS NULL THEN 'orphaned'
        ELSE 'drifted' END AS status
FROM ({compare_stored_levels_sql("booked")})"""


def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored transactions whose total does not equal price times quantity, such as totals defaulted to zero."""
    return find_total_mismatches(read_table(spark, data_dir, "stored_transactions"))


TOTAL_AMOUNT_AUDIT_SQL = """
WITH checked AS (
    SELECT transaction_id, total_amount, product_price * product_quantity AS product,
        if(isfinite(product), product, NULL) AS expected_amount,
        expected_amount - if(isfinite(total_amount), total_amount, NULL) AS gap
    FROM stored_transactions)
SELECT transaction_id,
    CASE WHEN expected_amount IS NULL THEN 'unverifiable' WHEN gap IS NULL THEN 'no_total'
        WHEN total_amount = 0 THEN 'zero_total' ELSE 'mismatch' END AS problem,
    total_amount, expected_amount, round(gap, 2) AS shortfall
FROM checked WHERE gap IS NULL OR abs(gap) > 0.005"""


def duplicate_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate charges: matching purchases with different IDs within a minute of each other."""
    return find_duplicate_charges(read_table(spark, data_dir, "stored_transactions"))


DUPLICATE_CHARGE_SUSPECTS_SQL = """
SELECT transaction_id, lag(transaction_id) OVER alike AS previous_id, customer_id, product_id, total_amount,
    (epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER alike)) / 1e6 AS gap_seconds
FROM stored_transactions
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND currency IS NOT NULL
    AND transaction_date IS NOT NULL AND isfinite(total_amount) AND total_amount > 0
WINDOW alike AS (
    PARTITION BY customer_id, product_id, currency, total_amount ORDER BY transaction_date, transaction_id)
QUALIFY gap_seconds <= 60"""


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original purchase to identify unmatched refunds that reduce the totals."""
    return match_refunds(read_table(spark, data_dir, "stored_transactions"))


REFUND_MATCHES_SQL = """
WITH RECURSIVE moves AS (
    SELECT transaction_id, customer_id, product_id, transaction_date::DATE AS day, product_quantity::BIGINT AS bought,
        CASE WHEN customer_id IS NULL OR product_id IS NULL OR transaction_date IS NULL THEN 'incomplete'
            WHEN customer_id = 'guest' THEN 'guest' END AS untraceable,
        row_number() OVER (
            PARTITION BY customer_id, product_id, transaction_date IS NULL
            ORDER BY transaction_date, product_quantity < 0, transaction_id) AS turn
    FROM stored_transactions WHERE product_quantity != 0),
before(customer_id, product_id, turn, owned, purchase_id, purchase_day) AS (
    SELECT customer_id, product_id, turn, 0::BIGINT, NULL::VARCHAR, NULL::DATE
    FROM moves WHERE turn = 1 AND untraceable IS NULL
    UNION ALL
    SELECT customer_id, product_id, turn + 1, greatest(owned + bought, 0),
        if(bought > 0, transaction_id, purchase_id), if(bought > 0, day, purchase_day)
    FROM before JOIN moves USING (customer_id, product_id, turn) WHERE untraceable IS NULL)
SELECT transaction_id, m.customer_id, m.product_id, -bought AS units, purchase_id,
    (day - purchase_day)::INTEGER AS days_since, greatest(units - coalesce(owned, 0), 0) AS unmatched_units,
    coalesce(untraceable, CASE WHEN purchase_id IS NULL THEN 'no_purchase' WHEN unmatched_units > 0 THEN 'excessive'
        ELSE 'matched' END) AS status
FROM moves m LEFT JOIN before b
    ON untraceable IS NULL AND m.customer_id = b.customer_id AND m.product_id = b.product_id AND m.turn = b.turn
WHERE bought < 0"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose amount is an interquartile range (IQR) outlier for their category and currency."""
    return find_iqr_outliers(read_table(spark, data_dir, "stored_transactions"))


AMOUNT_OUTLIERS_SQL = """
WITH amounts AS (
    SELECT transaction_id, product_category AS category, currency, total_amount, round(total_amount * 100) AS cents
    FROM stored_transactions WHERE isfinite(total_amount)),
quartiles AS (
    SELECT category, currency, list(cents ORDER BY cents)[(count(*) + 3) // 4] AS low,
        list(cents ORDER BY cents)[(3 * count(*) + 3) // 4] AS high
    FROM amounts GROUP BY category, currency)
SELECT transaction_id, category, currency, total_amount, low / 100 AS q1, high / 100 AS q3,
    if(cents > high, 'high', 'low') AS side
FROM amounts JOIN quartiles USING (category, currency)
WHERE cents NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)"""


def stored_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored transaction column: null, distinct, blank and non-finite counts, and maximum length."""
    return profile_columns(read_table(spark, data_dir, "stored_transactions"))


STORED_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
        count(DISTINCT {name}) AS n_distinct,
        {f"count(*) FILTER (trim({name}, ' ') = '')" if dtype == "string" else "NULL"}::BIGINT AS n_blank,
        {f"max(length({name}))" if dtype == "string" else "NULL"}::INTEGER AS max_length,
        {f"count(*) FILTER (NOT isfinite({name}))" if dtype == "double" else "NULL"}::BIGINT AS n_non_finite
    FROM stored_transactions"""
    for name, dtype in TRANSACTION_TYPES.items()
)
