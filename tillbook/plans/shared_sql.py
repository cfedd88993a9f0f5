"""Common table expressions (CTEs) and SQL fragments shared by the SQL equivalents of several pipelines."""

from tillbook.functions.wire import CAMEL, SNAKE, WireFormat
from tillbook.schemas import TEXT_COLUMNS, TRANSACTION_COLUMNS

TRANSACTION_COLUMNS_SQL = ", ".join(TRANSACTION_COLUMNS)

_SALE_COLUMNS_SQL = """transaction_date::DATE AS day, product_category AS category,
    CASE WHEN isfinite(total_amount) THEN total_amount ELSE 0 END AS amount"""
_IS_CURRENT = "seq = max(seq) OVER (PARTITION BY transaction_id) AS is_current"

CHANGES_CTE = f"""changes AS (
    SELECT *, {_SALE_COLUMNS_SQL}, {_IS_CURRENT} FROM (SELECT DISTINCT * FROM txn_changes)
    WHERE transaction_id IS NOT NULL AND product_category IS NOT NULL)"""

STORED_CTE = f"""stored AS (SELECT *, {_SALE_COLUMNS_SQL} FROM stored_transactions),
booked AS (SELECT * FROM stored WHERE day IS NOT NULL AND category IS NOT NULL)"""

ID_WINDOW = "(PARTITION BY transaction_id ORDER BY seq NULLS FIRST)"

IS_REDELIVERY = f"lag(seq) OVER {ID_WINDOW} IS NOT NULL AND " + " AND ".join(
    f"{name} IS NOT DISTINCT FROM lag({name}) OVER {ID_WINDOW}"
    for name in TRANSACTION_COLUMNS
)


def parsed_messages_cte(name: str, table: str, wire_format: WireFormat) -> str:
    """Build a CTE that parses the messages in `table` into transaction columns, `total_absent` and `reject_reason`."""
    json_values = {
        column: f"json_extract_string(j, '$.{field}')"
        for column, field in wire_format.members.items()
    }
    json_types = {
        column: f"json_type(j, '$.{field}')"
        for column, field in wire_format.members.items()
    }

    def parse_double_sql(column: str) -> str:
        return rf"""CASE WHEN regexp_full_match({json_values[column]}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(trim({json_values[column]}) AS DOUBLE) END"""

    raw_quantity = json_values["product_quantity"]
    raw_date = json_values["transaction_date"]
    return rf"""{name} AS (
    SELECT * EXCLUDE (j), CASE
        WHEN j IS NULL THEN 'malformed'
        WHEN json_type(j) != 'OBJECT' THEN 'not_object'
        WHEN {" OR ".join(f"{json_types[column]} IS NULL" for column in wire_format.required_columns)} THEN 'missing_key'
        WHEN isfinite(product_price) IS NOT TRUE OR isfinite(total_amount) IS NOT TRUE
            OR product_quantity IS NULL OR transaction_date IS NULL THEN 'bad_value'
        WHEN transaction_id IS NULL OR product_category IS NULL THEN 'null_key'
        WHEN {" OR ".join(f"length({column}) > 255" for column in TEXT_COLUMNS)} THEN 'too_long'
        END AS reject_reason
    FROM (
        SELECT *, {", ".join(f"{json_values[column]} AS {column}" for column in TEXT_COLUMNS)},
            {parse_double_sql("product_price")} AS product_price,
            {json_types["total_amount"]} IS NULL AS total_absent,
            CASE WHEN total_absent THEN 0 ELSE {parse_double_sql("total_amount")} END AS total_amount,
            CASE WHEN {json_types["product_quantity"]} = 'DOUBLE' OR regexp_full_match({raw_quantity}, ' *[+-]?\d+ *')
                THEN TRY_CAST(trunc(TRY_CAST(trim({raw_quantity}) AS DOUBLE)) AS INTEGER) END AS product_quantity,
            CASE WHEN NOT starts_with({raw_date}, '0000') AND regexp_full_match({raw_date}, '\d{{4}}-\d\d-\d\d'
                    || '([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)?)?')
                THEN TRY_CAST(left(regexp_extract({raw_date}, '^.{{10}}(.[\d:.]+)?'), 26) AS TIMESTAMP)
                END AS transaction_date
        FROM ({strict_json_sql(table)})))"""


def strict_json_sql(table: str) -> str:
    """Build a query that adds column `j`: the message value if it is strictly valid JSON, otherwise null.

    DuckDB's `json_valid` alone would accept NaN and trailing commas.
    """
    return rf"""SELECT *, CASE WHEN json_valid(msg_value) AND NOT regexp_matches(
        regexp_replace(msg_value, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[}}\]]')
        THEN msg_value END AS j FROM {table}"""


def _accepted_messages_cte(table: str, wire_format: WireFormat) -> str:
    return f"""{parsed_messages_cte("judged", table, wire_format)},
accepted AS (SELECT *, {_SALE_COLUMNS_SQL}, {_IS_CURRENT} FROM judged WHERE reject_reason IS NULL)"""


CAMEL_MESSAGES_CTE = _accepted_messages_cte("txn_messages", CAMEL)
SNAKE_MESSAGES_CTE = _accepted_messages_cte("txn_messages_snake", SNAKE)

STORED_LEVELS_CTE = """stored_levels AS (
    SELECT 'category' AS level, transaction_date, category, NULL::INTEGER AS year, NULL::INTEGER AS month,
        total_sales FROM stored_category_totals
    UNION ALL SELECT 'day', transaction_date, NULL, NULL, NULL, total_sales FROM stored_day_totals
    UNION ALL SELECT 'month', NULL, NULL, sales_year, sales_month, total_sales FROM stored_month_totals)"""

LEVEL_KEY = ("level", "transaction_date", "category", "year", "month")


def sum_all_levels_sql(sales_table: str, extra_aggs: str = "") -> str:
    """Build a query that sums `amount` as `total_sales` at the category, day and month levels.

    `sales_table` must have `day`, `category` and `amount` columns.
    """
    return f"""
    SELECT 'category' AS level, day AS transaction_date, category, NULL::INTEGER AS year,
        NULL::INTEGER AS month, sum(amount) AS total_sales{extra_aggs} FROM {sales_table} GROUP BY ALL
    UNION ALL SELECT 'day', day, NULL, NULL, NULL, sum(amount){extra_aggs} FROM {sales_table} GROUP BY ALL
    UNION ALL SELECT 'month', NULL, NULL, year(day)::INTEGER, month(day)::INTEGER, sum(amount){extra_aggs}
        FROM {sales_table} GROUP BY ALL"""


def compare_stored_levels_sql(sales_table: str) -> str:
    """Build a full outer join of stored totals (`stored_sales`) and recomputed totals (`summed`).

    `is_stored` flags the groups that exist in the stored totals.
    """
    return f"""
    SELECT {", ".join(f"coalesce(s.{name}, n.{name}) AS {name}" for name in LEVEL_KEY)},
        s.level IS NOT NULL AS is_stored, s.total_sales AS stored_sales, n.total_sales AS summed
    FROM stored_levels s FULL JOIN ({sum_all_levels_sql(sales_table)}) n
        ON {" AND ".join(f"s.{name} IS NOT DISTINCT FROM n.{name}" for name in LEVEL_KEY)}"""


def postings_sql(versions_table: str) -> str:
    """Build a query that emits an 'add' posting per version with a `seq` and a 'retract' per superseded version."""
    return f"""
    SELECT seq, 'add' AS kind, transaction_id, day AS transaction_date, category, amount AS delta
    FROM {versions_table} WHERE seq IS NOT NULL
    UNION ALL
    SELECT lead(seq) OVER {ID_WINDOW} AS successor, 'retract', transaction_id, day, category, 0 - amount
    FROM {versions_table} QUALIFY successor IS NOT NULL"""


VERSIONS_CTE = f"""{CHANGES_CTE}, {STORED_CTE},
versions AS (
    SELECT seq, transaction_id, day, category, amount, arrived_at FROM changes
    UNION ALL SELECT NULL, transaction_id, day, category, amount, NULL FROM booked)"""
