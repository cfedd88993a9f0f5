"""Streaming plans that replay the full typed change log in order, plus the freshness monitor."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.ledger import Ledger
from tillbook.operators.versions import SALE_COLUMNS
from tillbook.plans.shared_sql import (
    ID_WINDOW,
    CHANGES_CTE,
    IS_REDELIVERY,
    VERSIONS_CTE,
    TRANSACTION_COLUMNS_SQL,
    postings_sql,
)
from tillbook.session import new_work_folder
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.replay import replay_log
from tillbook.sources.tables import read_table, get_table_path
from tillbook.sources.topics import FolderTopic
from tillbook.streaming.corrections import (
    EFFECTIVE_CHANGES,
    decode_postings,
    start_postings,
    start_redelivery_filter,
)
from tillbook.streaming.expiry import ACTIVE_SALES, start_expiring_totals
from tillbook.streaming.freshness import (
    FRESHNESS_READINGS,
    FreshnessMonitor,
    observe_position,
)
from tillbook.streaming.late_routing import HOURLY_SALES, start_late_routing
from tillbook.streaming.live_figures import (
    DAILY_BUYERS,
    LEADERBOARD,
    SLIDING_SALES,
    start_daily_buyers,
    start_leaderboard,
    start_sliding_sales,
)
from tillbook.streaming.runtime import RunSettings, catch_up
from tillbook.streaming.sales_ledger import LedgerJob
from tillbook.streaming.velocity import VELOCITY_ALERTS, start_velocity_alerts

_JobStarter = Callable[[DataFrame, Warehouse, RunSettings], StreamingQuery]


def _replay_records(
    spark: SparkSession, data_dir: str, start: _JobStarter, *columns: str
) -> Warehouse:
    """Replay the full change log through a streaming job, selecting only `columns` if given."""
    warehouse = Warehouse.scratch(spark, "live")
    with replay_log(spark, data_dir, "txn_changes", columns) as changes:
        catch_up(start(changes, warehouse, RunSettings.scratch(spark)))
    return warehouse


def stream_signed_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream signed postings to a topic, with the stored transactions as initial state, and return all postings."""
    topic = FolderTopic(new_work_folder(spark, "topic"))
    stored_transactions = read_table(spark, data_dir, "stored_transactions")
    with replay_log(spark, data_dir, "txn_changes", SALE_COLUMNS) as changes:
        catch_up(
            start_postings(
                changes,
                topic,
                Warehouse.scratch(spark, "live"),
                RunSettings.scratch(spark),
                stored_transactions,
            )
        )
    return decode_postings(topic.read(spark))


STREAM_SIGNED_DELTAS_SQL = f"WITH {VERSIONS_CTE} {postings_sql('versions')}"


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by dropping unchanged redeliveries, and return the remaining changes."""
    return _replay_records(spark, data_dir, start_redelivery_filter).read(
        EFFECTIVE_CHANGES
    )


STREAM_DROP_REDELIVERIES_SQL = f"WITH {CHANGES_CTE} SELECT seq, {TRANSACTION_COLUMNS_SQL} FROM changes QUALIFY NOT ({IS_REDELIVERY})"


def stream_totals_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals, expiring each transaction's state after seven days of inactivity."""
    totals = _replay_records(
        spark, data_dir, start_expiring_totals, *SALE_COLUMNS, "arrived_at"
    ).read(ACTIVE_SALES)
    return totals.selectExpr(
        "transaction_date", "total_sales", "n_transactions AS n_standing"
    )


STREAM_TOTALS_WITH_EXPIRY_SQL = f"""
WITH {CHANGES_CTE},
clocked AS (SELECT *, max(arrived_at) OVER (ORDER BY seq) AS clock FROM changes),
judged AS (
    SELECT day, amount, (lead(clock) OVER {ID_WINDOW} <= arrived_at + INTERVAL 168 HOUR) IS NOT TRUE AS stands
    FROM clocked)
SELECT day AS transaction_date, sum(if(stands, amount, 0)) AS total_sales, count(*) FILTER (stands) AS n_standing
FROM judged GROUP BY ALL"""


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly on-time and late sales, routing records past the two-hour allowed lateness to a side table."""
    return _replay_records(spark, data_dir, start_late_routing).read(HOURLY_SALES)


STREAM_LATE_ROUTING_SQL = f"""
WITH {CHANGES_CTE},
firsts AS (
    SELECT date_trunc('hour', transaction_date) AS window_start, amount,
        arrived_at >= window_start + INTERVAL 3 HOUR AS late
    FROM changes QUALIFY row_number() OVER {ID_WINDOW} = 1)
SELECT window_start, count(*) FILTER (NOT late) AS n_on_time, sum(if(late, 0, amount)) AS on_time_sales,
    count(*) FILTER (late) AS n_late, sum(if(late, amount, 0)) AS late_sales
FROM firsts GROUP BY ALL"""


def stream_sliding_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category in one-hour windows sliding every 15 minutes, applying corrections."""
    return (
        _replay_records(spark, data_dir, start_sliding_sales, *SALE_COLUMNS)
        .read(SLIDING_SALES)
        .drop("balance")
    )


STREAM_SLIDING_SALES_SQL = f"""
WITH {CHANGES_CTE}
SELECT time_bucket(INTERVAL 15 MINUTE, transaction_date) - to_minutes(back) AS window_start, category,
    count(*) AS n_transactions, sum(amount) AS total_sales
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM changes WHERE is_current) GROUP BY ALL"""


def stream_product_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten products by sales, updating the ranking as corrections arrive."""
    return _replay_records(
        spark, data_dir, start_leaderboard, *SALE_COLUMNS, "product_id"
    ).read(LEADERBOARD)


STREAM_PRODUCT_LEADERBOARD_SQL = f"""
WITH {CHANGES_CTE},
daily AS (
    SELECT day, product_id, round(sum(amount), 2) + 0 AS total_sales, count(*) AS n_transactions
    FROM changes WHERE is_current AND product_id IS NOT NULL GROUP BY ALL)
SELECT day AS transaction_date,
    (row_number() OVER (PARTITION BY day ORDER BY total_sales DESC, product_id))::INTEGER AS sales_rank,
    product_id, total_sales, n_transactions
FROM daily QUALIFY sales_rank <= 10"""


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for customers with five or more transactions in a ten-minute tumbling window."""
    columns = ["transaction_id", "customer_id", "transaction_date"]
    return _replay_records(spark, data_dir, start_velocity_alerts, *columns).read(
        VELOCITY_ALERTS
    )


STREAM_VELOCITY_ALERTS_SQL = """
WITH sightings AS (
    SELECT customer_id, time_bucket(INTERVAL 10 MINUTE, transaction_date) AS window_start, transaction_id,
        min(seq) AS seq
    FROM txn_changes WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL)
SELECT customer_id, window_start, count(*) AS n_transactions, list(seq ORDER BY seq)[5] AS raised_at_seq
FROM sightings GROUP BY ALL HAVING count(*) >= 5"""


def stream_approx_daily_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day and category from the stream."""
    columns = ["customer_id", "transaction_date", "product_category"]
    return _replay_records(spark, data_dir, start_daily_buyers, *columns).read(
        DAILY_BUYERS
    )


def stream_freshness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the main job as it consumes the topic, and return its throughput and lag per micro-batch."""
    job = LedgerJob(Ledger(Warehouse.scratch(spark, "ledger")))
    metrics_warehouse = Warehouse.scratch(spark, "freshness")
    with replay_log(spark, data_dir, "txn_messages") as messages:
        query = job.start(observe_position(messages), RunSettings.scratch(spark))
        try:
            FreshnessMonitor(
                query,
                FolderTopic(get_table_path(data_dir, "txn_messages")),
                metrics_warehouse,
            ).follow(poll_seconds=1)
        finally:
            query.stop()
    return metrics_warehouse.read(FRESHNESS_READINGS)
