"""Alerts on customers who make many transactions in a short time, a common sign of card testing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.clock import window_start
from tillbook.operators.ranking import top_per_group
from tillbook.operators.skew import prune_to_keys
from tillbook.session import cached
from tillbook.sinks.warehouse import Table, Warehouse
from tillbook.streaming.memory import deduplicate_keep_first
from tillbook.streaming.recall import StateLookup
from tillbook.streaming.runtime import MicroBatch, RunSettings, start_job

_WINDOW_KEY = ("customer_id", "window_start")
_WINDOW_COUNTS_DDL = "customer_id string, window_start timestamp_ntz, n_transactions bigint, raised_at_seq bigint"

WINDOW_COUNTS = Table("customer_window_counts", _WINDOW_COUNTS_DDL, _WINDOW_KEY)
VELOCITY_ALERTS = Table("velocity_alerts", _WINDOW_COUNTS_DDL, _WINDOW_KEY)


def start_velocity_alerts(
    records: DataFrame,
    warehouse: Warehouse,
    run: RunSettings,
    limit: int = 5,
    window_minutes: int = 10,
) -> StreamingQuery:
    """Raise one alert per customer and window, at the `seq` where the distinct transaction count reaches `limit`.

    The alert's count keeps increasing afterwards. Corrections never retract an alert.
    """
    warehouse.create(WINDOW_COUNTS, VELOCITY_ALERTS)
    events = records.filter(
        "transaction_id IS NOT NULL AND customer_id IS NOT NULL"
    ).select(
        "customer_id",
        window_start("transaction_date", window_minutes).alias("window_start"),
        "transaction_id",
        "seq",
    )

    def update_alerts(batch: MicroBatch) -> None:
        stored = prune_to_keys(batch.held, batch.rows, _WINDOW_KEY, batch.n_rows)
        with cached(_update_window_counts(stored, batch.rows, limit)) as counts:
            alerts = counts.filter("raised_at_seq IS NOT NULL")
            batch.commit(WINDOW_COUNTS.upsert(counts), VELOCITY_ALERTS.upsert(alerts))
            batch.show(alerts)

    deduplicated = deduplicate_keep_first(
        events, [*_WINDOW_KEY, "transaction_id"]
    ).drop("transaction_id")
    lookup = StateLookup(WINDOW_COUNTS, events)
    return start_job(
        VELOCITY_ALERTS.name,
        deduplicated,
        warehouse,
        run,
        update_alerts,
        replay_safe=False,
        recall=lookup,
    )


def _update_window_counts(
    stored: DataFrame, new_transactions: DataFrame, limit: int
) -> DataFrame:
    """Add new transactions to the stored counts. Only the first `limit` in a window can trigger its alert."""
    earliest = top_per_group(
        new_transactions, _WINDOW_KEY, ["seq"], limit, "place"
    ).select(*_WINDOW_KEY, "seq")
    windows = (
        stored.selectExpr("*", "n_transactions AS n_held")
        .unionByName(
            new_transactions.selectExpr(*_WINDOW_KEY, "1L AS n_transactions"),
            allowMissingColumns=True,
        )
        .unionByName(earliest, allowMissingColumns=True)
        .groupBy(*_WINDOW_KEY)
        .agg(
            F.expr("sum(n_transactions) AS n_transactions"),
            F.expr("coalesce(max(n_held), 0) AS n_held"),
            F.expr("max(raised_at_seq) AS raised_before"),
            F.expr("sort_array(collect_list(seq)) AS earliest"),
        )
    )
    raised_at_sql = f"coalesce(raised_before, get(earliest, int({limit - 1} - n_held)))"
    return windows.selectExpr(
        *_WINDOW_KEY, "n_transactions", f"{raised_at_sql} AS raised_at_seq"
    )
