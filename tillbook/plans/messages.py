"""Plans over the raw messages: parsing, quarantine, compaction and topic health."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics.topic_health import (
    find_order_dependent_transactions,
    compute_daily_quality_metrics,
    profile_json_fields,
)
from tillbook.functions.wire import CAMEL, SNAKE
from tillbook.jobs.mixed_ingest import MERGED_TOPICS, ingest_topics
from tillbook.ledger import QUARANTINE
from tillbook.operators.compaction import compact_messages
from tillbook.operators.parsing import select_accepted, parse_messages, select_rejected
from tillbook.plans.shared_sql import (
    ID_WINDOW,
    CAMEL_MESSAGES_CTE,
    SNAKE_MESSAGES_CTE,
    TRANSACTION_COLUMNS_SQL,
    parsed_messages_cte,
    strict_json_sql,
)
from tillbook.schemas import MESSAGE_DDL
from tillbook.sinks.warehouse import Table, Warehouse
from tillbook.sources.tables import read_repartitioned, read_table

COMPACTED_MESSAGES = Table(
    "compacted_messages", f"{MESSAGE_DDL}, n_replaced bigint", key=("seq",)
)


def parse_transactions_camel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse camelCase messages and return those the main job accepts as typed transactions."""
    return select_accepted(
        parse_messages(read_repartitioned(spark, data_dir, "txn_messages"), CAMEL)
    )


PARSE_TRANSACTIONS_CAMEL_SQL = (
    f"WITH {CAMEL_MESSAGES_CTE} SELECT seq, {TRANSACTION_COLUMNS_SQL} FROM accepted"
)


def parse_transactions_snake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse snake_case messages and return those the second job accepts as typed transactions."""
    return select_accepted(
        parse_messages(read_repartitioned(spark, data_dir, "txn_messages_snake"), SNAKE)
    )


PARSE_TRANSACTIONS_SNAKE_SQL = (
    f"WITH {SNAKE_MESSAGES_CTE} SELECT seq, {TRANSACTION_COLUMNS_SQL} FROM accepted"
)


def parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages the main job rejects, and return them with the rejection reason."""
    parsed = parse_messages(read_repartitioned(spark, data_dir, "txn_messages"), CAMEL)
    return (
        Warehouse.scratch(spark, "rejects")
        .save(QUARANTINE, select_rejected(parsed))
        .drop(*QUARANTINE.optional)
    )


PARSE_REJECTS_SQL = f"""
WITH {CAMEL_MESSAGES_CTE} SELECT seq, msg_value, reject_reason FROM judged WHERE reject_reason IS NOT NULL"""


def mixed_format_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both topics into one transactions table, accepting either wire format for each message."""
    topics = {
        "camel": read_repartitioned(spark, data_dir, "txn_messages"),
        "snake": read_repartitioned(spark, data_dir, "txn_messages_snake"),
    }
    warehouse = Warehouse.scratch(spark, "all-topics")
    ingest_topics(topics, warehouse)
    return warehouse.read(MERGED_TOPICS)


MIXED_FORMAT_INGEST_SQL = f"""
WITH messages AS (SELECT 'camel' AS topic, * FROM txn_messages UNION ALL SELECT 'snake', * FROM txn_messages_snake),
{parsed_messages_cte("as_camel", "messages", CAMEL)},
refused AS (SELECT topic, seq, msg_key, msg_value, arrived_at FROM as_camel WHERE reject_reason IS NOT NULL),
{parsed_messages_cte("as_snake", "refused", SNAKE)},
last_of_topic AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS n_messages
    FROM (FROM as_camel UNION ALL BY NAME FROM as_snake) WHERE reject_reason IS NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY transaction_id, topic))
SELECT {TRANSACTION_COLUMNS_SQL}, topic, seq, n_messages FROM last_of_topic
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at DESC, topic) = 1"""


def wire_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types that producers send, including fields not in the schema."""
    return profile_json_fields(
        read_repartitioned(spark, data_dir, "txn_messages"), CAMEL
    )


WIRE_SCHEMA_DRIFT_SQL = f"""
WITH objects AS (SELECT seq, j FROM ({strict_json_sql("txn_messages")}) WHERE json_type(j) = 'OBJECT')
SELECT member.key AS member_name,
    CASE WHEN member.type = 'VARCHAR' THEN 'string' WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN 'number' ELSE lower(member.type) END AS json_type,
    count(*) AS n_messages, min(seq) AS first_seq, max(seq) AS last_seq,
    member.key IN {tuple(CAMEL.members.values())} AS in_schema
FROM objects, json_each(j) AS member GROUP BY ALL"""


def ingest_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data quality metrics: rejects, totals defaulted to zero, key mismatches and repeated IDs."""
    return compute_daily_quality_metrics(
        read_repartitioned(spark, data_dir, "txn_messages"), CAMEL
    )


INGEST_QUALITY_DAILY_SQL = f"""
WITH {CAMEL_MESSAGES_CTE},
flagged AS (
    SELECT *, reject_reason IS NULL AS ok, count(*) FILTER (reject_reason IS NULL) OVER {ID_WINDOW} > 1 AS known
    FROM judged)
SELECT arrived_at::DATE AS arrival_date, count(*) AS n_messages, count(*) FILTER (ok) AS n_accepted,
    count(*) FILTER (NOT ok) AS n_rejected, count(*) FILTER (ok AND total_absent) AS n_total_absent,
    count(*) FILTER (ok AND msg_key IS DISTINCT FROM transaction_id) AS n_miskeyed,
    count(*) FILTER (ok AND known) AS n_known_id
FROM flagged GROUP BY ALL"""


def reordering_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions sent under multiple message keys whose totals would depend on cross-partition ordering."""
    return find_order_dependent_transactions(
        read_repartitioned(spark, data_dir, "txn_messages"), CAMEL
    )


REORDERING_RISKS_SQL = f"""
WITH {CAMEL_MESSAGES_CTE},
contenders AS (FROM accepted QUALIFY msg_key IS NULL OR seq = max(seq) OVER (PARTITION BY transaction_id, msg_key))
SELECT transaction_id, count(*) AS n_contenders, arg_max(amount, seq) AS booked_amount, min(amount) AS lowest_amount,
    max(amount) AS highest_amount, count(DISTINCT (day, category)) > 1 AS group_differs
FROM contenders GROUP BY ALL HAVING count(DISTINCT (day, category, amount)) > 1"""


def topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted topic archive with only the latest message per key, to keep replays short."""
    compacted = compact_messages(read_table(spark, data_dir, "txn_messages"))
    return Warehouse.scratch(spark, "compacted").save(COMPACTED_MESSAGES, compacted)


TOPIC_COMPACTION_SQL = """
SELECT seq, msg_key, msg_value, arrived_at, if(msg_key IS NULL, 0, count(*) OVER by_key - 1) AS n_replaced
FROM txn_messages WINDOW by_key AS (PARTITION BY msg_key)
QUALIFY (msg_key IS NULL OR seq = max(seq) OVER by_key) AND msg_value IS NOT NULL"""
