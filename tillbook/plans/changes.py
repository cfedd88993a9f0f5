"""Batch plans over the typed change log: current versions, postings, totals and history."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics.restatements import (
    count_corrections_by_column,
    compute_overcount_by_state_ttl,
    summarize_daily_change_types,
    compute_monthly_totals_by_report_date,
    compute_overcount_by_category,
    compute_restatements_after_close,
)
from tillbook.analytics.sales import compute_running_category_totals
from tillbook.analytics.topic_health import compute_daily_lateness
from tillbook.operators.constraints import find_violations
from tillbook.operators.totals import CATEGORY, DAY, MONTH, current_totals
from tillbook.operators.versions import (
    CONTENT_COLUMNS,
    to_sales,
    current_versions,
    filter_valid_changes,
    prior_versions,
    signed_postings,
    version_history,
    with_prior_version,
)
from tillbook.plans.shared_sql import (
    ID_WINDOW,
    CHANGES_CTE,
    IS_REDELIVERY,
    VERSIONS_CTE,
    TRANSACTION_COLUMNS_SQL,
    postings_sql,
)
from tillbook.schemas import TEXT_COLUMNS, TRANSACTION_DDL
from tillbook.sinks.warehouse import Table, Warehouse
from tillbook.sources.tables import read_table

HISTORY = Table(
    "transaction_history",
    f"{TRANSACTION_DDL}, version_no int, from_seq bigint, to_seq bigint, valid_from timestamp_ntz,"
    " valid_to timestamp_ntz, n_deliveries bigint",
    key=("transaction_id", "version_no"),
)

# Candidate state TTLs, from one hour to 90 days.
MEMORY_HOURS = (1, 6, 24, 72, 168, 336, 720, 2160)


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_changes(read_table(spark, data_dir, "txn_changes"))


def sales_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate corrected sales by day and category, keeping emptied groups with a total of 0."""
    return current_totals(_read_changes(spark, data_dir), CATEGORY)


SALES_PER_CATEGORY_SQL = f"""
WITH {CHANGES_CTE}
SELECT day AS transaction_date, category, sum(if(is_current, amount, 0)) AS total_sales
FROM changes GROUP BY day, category"""


def sales_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day, applying corrections regardless of how late they arrive."""
    return current_totals(_read_changes(spark, data_dir), DAY)


SALES_PER_DAY_SQL = f"""
WITH {CHANGES_CTE}
SELECT day AS transaction_date, sum(if(is_current, amount, 0)) AS total_sales FROM changes GROUP BY day"""


def sales_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by calendar month, applying corrections across month and year boundaries."""
    return current_totals(_read_changes(spark, data_dir), MONTH)


SALES_PER_MONTH_SQL = f"""
WITH {CHANGES_CTE}
SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month, sum(if(is_current, amount, 0)) AS total_sales
FROM changes GROUP BY ALL"""


def transactions_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each transaction by arrival order."""
    return current_versions(_read_changes(spark, data_dir))


TRANSACTIONS_CURRENT_SQL = f"""
WITH {CHANGES_CTE}
SELECT {TRANSACTION_COLUMNS_SQL}, seq, count(*) OVER (PARTITION BY transaction_id) AS n_changes FROM changes QUALIFY is_current"""


def prior_version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the version each change replaces: an earlier change, a stored row or none."""
    return prior_versions(
        _read_changes(spark, data_dir),
        read_table(spark, data_dir, "stored_transactions"),
    )


PRIOR_VERSION_LOOKUP_SQL = f"""
WITH {CHANGES_CTE},
linked AS (SELECT seq, transaction_id, lag(seq) OVER {ID_WINDOW} AS prev_seq FROM changes)
SELECT l.seq, l.transaction_id,
    CASE WHEN c.seq IS NOT NULL THEN 'changes' WHEN s.transaction_id IS NOT NULL THEN 'stored' ELSE 'none' END
        AS found_in,
    prev_seq, coalesce(c.category, s.product_category) AS prev_category,
    coalesce(c.day, s.transaction_date::DATE) AS prev_date, coalesce(c.total_amount, s.total_amount) AS prev_amount
FROM linked l LEFT JOIN changes c ON c.seq = prev_seq
    LEFT JOIN stored_transactions s ON s.transaction_id = if(prev_seq IS NULL, l.transaction_id, NULL)"""


def signed_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build signed postings that retract each previous amount from its group and add the new amount."""
    return signed_postings(
        with_prior_version(
            to_sales(_read_changes(spark, data_dir), "seq", "transaction_id")
        )
    )


SIGNED_DELTAS_SQL = f"WITH {CHANGES_CTE} {postings_sql('changes')}"


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that violate the keyed tables' constraints, with one row per invalid column."""
    violations = find_violations(read_table(spark, data_dir, "txn_changes"))
    return violations.select(
        "seq", "column_name", "violation", "text_length", "transaction_id"
    )


CONSTRAINT_VIOLATIONS_SQL = f"""
WITH cells AS (
    SELECT DISTINCT seq, transaction_id, unnest({list(TEXT_COLUMNS)}) AS column_name,
        unnest([{", ".join(TEXT_COLUMNS)}]) AS content
    FROM txn_changes)
SELECT seq, column_name, if(content IS NULL, 'null_key', 'too_long') AS violation,
    length(content)::INTEGER AS text_length, transaction_id
FROM cells
WHERE length(content) > 255 OR (content IS NULL AND column_name IN ('transaction_id', 'product_category'))"""


def running_sales_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second job's full changelog: the running category total after each record."""
    return compute_running_category_totals(read_table(spark, data_dir, "txn_changes"))


RUNNING_SALES_PER_CATEGORY_SQL = """
SELECT seq, (first(arrived_at) OVER so_far)::DATE AS transaction_date, product_category AS category,
    sum(if(isfinite(total_amount), total_amount, 0)) OVER so_far AS total_sales
FROM (SELECT DISTINCT * FROM txn_changes) WHERE product_category IS NOT NULL
WINDOW so_far AS (PARTITION BY product_category ORDER BY seq)"""


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version with its validity interval (SCD Type 2), preserving history that upserts overwrite."""
    return Warehouse.scratch(spark, "history").save(
        HISTORY, version_history(_read_changes(spark, data_dir))
    )


TRANSACTION_HISTORY_SQL = f"""
WITH {CHANGES_CTE},
flagged AS (SELECT *, NOT ({IS_REDELIVERY}) AS starts FROM changes),
numbered AS (SELECT *, (count(*) FILTER (starts) OVER {ID_WINDOW})::INTEGER AS version_no FROM flagged),
versions AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id, version_no) AS n_deliveries FROM numbered QUALIFY starts)
SELECT {TRANSACTION_COLUMNS_SQL}, version_no, seq AS from_seq, lead(seq) OVER {ID_WINDOW} AS to_seq, arrived_at AS valid_from,
    lead(arrived_at) OVER {ID_WINDOW} AS valid_to, n_deliveries
FROM versions"""


def sales_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals as of the end of each past day, to explain differences between reports."""
    return compute_monthly_totals_by_report_date(_read_changes(spark, data_dir))


SALES_AS_OF_SQL = f"""
WITH {CHANGES_CTE},
known AS (
    SELECT report_date, day, amount, seq = max(seq) OVER (PARTITION BY report_date, transaction_id) AS stands
    FROM (SELECT DISTINCT arrived_at::DATE AS report_date FROM changes)
        JOIN changes ON arrived_at::DATE <= report_date)
SELECT report_date, year(day)::INTEGER AS year, month(day)::INTEGER AS month,
    sum(if(stands, amount, 0)) AS total_sales, count(*) FILTER (stands) AS n_transactions
FROM known GROUP BY ALL"""


def month_close_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much late records and corrections restated each category's sales after month-end close."""
    return compute_restatements_after_close(
        _read_changes(spark, data_dir),
        read_table(spark, data_dir, "stored_transactions"),
    )


MONTH_CLOSE_RESTATEMENTS_SQL = f"""
WITH {VERSIONS_CTE},
placed AS (SELECT *, row_number() OVER {ID_WINDOW} AS place, last_day(day) + 1 AS closes_at FROM versions),
judged AS (
    SELECT day, category, amount, place = max(place) OVER (PARTITION BY transaction_id) AS is_final,
        coalesce(arrived_at < closes_at, true) AND NOT EXISTS (
            FROM placed later WHERE later.transaction_id = v.transaction_id AND later.place > v.place
                AND later.arrived_at < v.closes_at) AS stood_at_close
    FROM placed v)
SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month, category,
    round(sum(if(stood_at_close, amount, 0)), 2) + 0 AS closed_sales,
    round(sum(if(is_final, amount, 0)), 2) + 0 AS final_sales,
    round(sum(if(is_final, amount, 0)) - sum(if(stood_at_close, amount, 0)), 2) + 0 AS restated_by
FROM judged GROUP BY ALL"""


def double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two jobs by measuring the overcount from summing all deliveries instead of current versions."""
    return compute_overcount_by_category(_read_changes(spark, data_dir))


DOUBLE_COUNT_AUDIT_SQL = f"""
WITH {CHANGES_CTE},
judged AS (SELECT *, category = arg_max(category, seq) OVER (PARTITION BY transaction_id) AS stayed FROM changes)
SELECT category, count(*) AS n_delivered, sum(amount) AS delivered_sales, count(*) FILTER (is_current) AS n_current,
    sum(if(is_current, amount, 0)) AS current_sales,
    sum(if(stayed AND NOT is_current, amount, 0)) AS recounted_sales, sum(if(stayed, 0, amount)) AS moved_away_sales
FROM judged GROUP BY ALL"""


def change_kinds_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new sales, redeliveries and each correction type by arrival date, with their net effect on sales."""
    return summarize_daily_change_types(_read_changes(spark, data_dir))


CHANGE_KINDS_DAILY_SQL = f"""
WITH {CHANGES_CTE},
judged AS (
    SELECT arrived_at::DATE AS arrival_date, amount - coalesce(lag(amount) OVER by_id, 0) AS effect,
        CASE WHEN lag(seq) OVER by_id IS NULL THEN 'new' WHEN {IS_REDELIVERY} THEN 'redelivered'
            WHEN day != lag(day) OVER by_id THEN 'redated'
            WHEN category != lag(category) OVER by_id THEN 'recategorized'
            WHEN amount != lag(amount) OVER by_id THEN 'amount_changed' ELSE 'edited' END AS kind
    FROM changes WINDOW by_id AS {ID_WINDOW})
SELECT arrival_date, kind, count(*) AS n_changes, round(sum(effect), 2) + 0 AS net_sales_change
FROM judged GROUP BY ALL"""


def corrections_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections per column, including how many overwrite an existing value with null."""
    return count_corrections_by_column(_read_changes(spark, data_dir))


CORRECTIONS_BY_COLUMN_SQL = f"WITH {CHANGES_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_corrections, count(*) - count(old) AS n_filled,
        count(*) - count(new) AS n_blanked
    FROM (SELECT {name} AS new, lag({name}) OVER {ID_WINDOW} AS old FROM changes QUALIFY row_number() OVER {ID_WINDOW} > 1)
    WHERE new IS DISTINCT FROM old HAVING count(*) > 0"""
    for name in CONTENT_COLUMNS
)


def expiry_trade_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute double-counted sales for each candidate state TTL, to help choose one for the expiring totals job."""
    return compute_overcount_by_state_ttl(_read_changes(spark, data_dir), MEMORY_HOURS)


EXPIRY_TRADE_OFFS_SQL = f"""
WITH {CHANGES_CTE},
clocked AS (SELECT *, max(arrived_at) OVER (ORDER BY seq) AS clock FROM changes),
replaced AS (SELECT *, lead(clock) OVER {ID_WINDOW} AS replaced_at FROM clocked QUALIFY replaced_at IS NOT NULL),
judged AS (
    SELECT *, replaced_at > arrived_at + to_hours(memory_hours) AS forgotten
    FROM (SELECT *, unnest({list(MEMORY_HOURS)}) AS memory_hours FROM replaced))
SELECT memory_hours, count(*) AS n_replaced, count(*) FILTER (forgotten) AS n_forgotten,
    round(sum(if(forgotten, amount, 0)), 2) + 0 AS overcounted_sales
FROM judged GROUP BY ALL"""


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily arrival lag statistics, which indicate how long totals take to stabilize."""
    return compute_daily_lateness(read_table(spark, data_dir, "txn_changes"))


ARRIVAL_LATENESS_SQL = """
WITH lags AS (
    SELECT arrived_at::DATE AS arrival_date, transaction_date::DATE AS day,
        (epoch_us(arrived_at) - epoch_us(transaction_date)) / 1e6 AS lag
    FROM (SELECT DISTINCT * FROM txn_changes))
SELECT arrival_date, count(*) AS n_records, count(*) FILTER (lag < 0) AS n_ahead,
    count(*) FILTER (day < arrival_date) AS n_earlier_day,
    count(*) FILTER (last_day(day) < last_day(arrival_date)) AS n_earlier_month,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS p50_lag_seconds,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag_seconds, max(lag) AS max_lag_seconds
FROM lags GROUP BY arrival_date"""
