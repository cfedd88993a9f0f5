"""Hourly sales with a grace period, and a side table for records that arrive after it.

A watermark would drop late records silently. Here lateness is based on each record's arrival time, so the
results don't depend on micro-batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.clock import window_start
from tillbook.functions.money import sales_amount
from tillbook.operators.versions import BY_ID, filter_valid_changes
from tillbook.schemas import CHANGE_DDL
from tillbook.sinks.warehouse import Table, Warehouse
from tillbook.streaming.memory import deduplicate_keep_first
from tillbook.streaming.runtime import (
    MicroBatch,
    RunSettings,
    start_job,
    rocksdb_state_store,
)

HOURLY_SALES = Table(
    "hourly_sales",
    "window_start timestamp_ntz, n_on_time bigint, on_time_sales double, n_late bigint, late_sales double",
    key=("window_start",),
)
LATE_RECORDS = Table("late_records", f"window_start timestamp_ntz, {CHANGE_DDL}")


def start_late_routing(
    records: DataFrame,
    warehouse: Warehouse,
    run: RunSettings,
    grace: timedelta = timedelta(hours=2),
) -> StreamingQuery:
    """Aggregate each transaction's first change by hour, as on time if it arrived before `grace` expired."""
    warehouse.create(HOURLY_SALES, LATE_RECORDS)
    hour_start = window_start("transaction_date", 60)
    is_late = F.col("arrived_at") - hour_start >= timedelta(hours=1) + grace
    # Only late records retain all their columns, which keeps the state per transaction small.
    sales = filter_valid_changes(records).select(
        "seq",
        "transaction_id",
        hour_start.alias("window_start"),
        sales_amount().alias("amount"),
        F.when(is_late, F.struct(*records.columns)).alias("late"),
    )

    def route_batch(batch: MicroBatch) -> None:
        deltas = batch.rows.selectExpr(
            "window_start",
            "if(late IS NULL, 1L, 0L) AS n_on_time",
            "if(late IS NULL, amount, 0d) AS on_time_sales",
            "if(late IS NULL, 0L, 1L) AS n_late",
            "if(late IS NULL, 0d, amount) AS late_sales",
        )
        sum_exprs = [F.sum(name).alias(name) for name in deltas.columns[1:]]
        hourly_totals = (
            warehouse.read(HOURLY_SALES)
            .unionByName(deltas)
            .groupBy("window_start")
            .agg(*sum_exprs)
        )
        late_records = batch.rows.filter("late IS NOT NULL").select(
            "window_start", "late.*"
        )
        batch.commit(
            HOURLY_SALES.replace(hourly_totals), LATE_RECORDS.append(late_records)
        )
        batch.show(hourly_totals.join(deltas, "window_start", "left_semi"))

    deduplicated = deduplicate_keep_first(sales, BY_ID).drop(*BY_ID)
    with rocksdb_state_store(warehouse.spark):
        return start_job(
            "late_routing", deduplicated, warehouse, run, route_batch, replay_safe=False
        )
