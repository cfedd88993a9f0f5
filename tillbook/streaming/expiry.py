"""Daily totals with bounded state: a transaction's state expires after a period of inactivity (TTL).

An update to an expired transaction can't reverse the old amount, so both amounts are counted.
Expiry uses stream time, the latest arrival time seen so far, which makes replays deterministic.

Records must arrive in `seq` order. An out-of-order record could duplicate one that has already expired, so it is
excluded from the totals. Unless it is a known duplicate, it is written to the `OUT_OF_ORDER` table instead.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.ranking import latest_per_key
from tillbook.operators.totals import DAY, to_balance_deltas
from tillbook.operators.versions import (
    BY_ID,
    to_sales,
    filter_valid_changes,
    with_arrival_clock,
    with_prior_version,
)
from tillbook.session import cached
from tillbook.sinks.warehouse import Table, Warehouse
from tillbook.streaming.memory import (
    AGGREGATE_DDL,
    apply_deltas_to_aggregates,
    detect_out_of_order_rows,
)
from tillbook.streaming.runtime import MicroBatch, RunSettings, start_job

ACTIVE_SALES = Table(
    "standing_sales_per_day", f"{DAY.key_ddl}, {AGGREGATE_DDL}", DAY.key
)
RECENT_VERSIONS = Table(
    "recent_versions",
    "seq bigint, transaction_id string, arrived_at timestamp_ntz, transaction_date date, amount double",
    key=("transaction_id",),
)
OUT_OF_ORDER = Table(
    f"{ACTIVE_SALES.name}_out_of_order", RECENT_VERSIONS.ddl, key=("seq",)
)


def start_expiring_totals(
    records: DataFrame,
    warehouse: Warehouse,
    run: RunSettings,
    memory: timedelta = timedelta(days=7),
) -> StreamingQuery:
    """Maintain `ACTIVE_SALES`, reversing only versions that arrived within `memory` (the TTL) of stream time."""
    warehouse.create(ACTIVE_SALES, RECENT_VERSIONS, OUT_OF_ORDER)
    sales = to_sales(
        filter_valid_changes(records), "seq", "transaction_id", "arrived_at"
    ).drop("category")

    def update_totals(batch: MicroBatch) -> None:
        late_df, marks = detect_out_of_order_rows(batch)
        commit = partial(batch.commit, **marks)
        if late_df is not None:
            known_versions = warehouse.lookup(RECENT_VERSIONS, late_df, batch.n_rows)
            commit = partial(
                commit,
                OUT_OF_ORDER.upsert(
                    late_df.distinct().join(known_versions, "seq", "left_anti")
                ),
            )
        high_water_mark = warehouse.marks.get("reached_seq")
        new_df = (
            batch.rows
            if high_water_mark is None
            else batch.rows.filter(F.col("seq") > high_water_mark)
        )
        last_seq, last_arrival = new_df.agg(F.max("seq"), F.max("arrived_at")).first()
        if last_seq is None:
            commit()
            return

        prev_stream_time = datetime.fromisoformat(
            warehouse.marks.get("clock", datetime.min.isoformat())
        )
        stream_time = max(prev_stream_time, last_arrival)
        state_df = warehouse.lookup(RECENT_VERSIONS, new_df, batch.n_rows)
        with cached(with_prior_version(new_df, state_df, batch.n_rows)) as changes:
            timestamped_df = with_arrival_clock(changes, batch.n_rows).withColumn(
                "clock", F.greatest("clock", _timestamp_ntz_literal(prev_stream_time))
            )
            unexpired_prior = F.when(
                F.expr("clock - prior.arrived_at") <= memory, F.col("prior")
            )
            deltas = to_balance_deltas(
                timestamped_df.withColumn("prior", unexpired_prior), DAY.key
            )
            totals = apply_deltas_to_aggregates(
                warehouse.read(ACTIVE_SALES), deltas, DAY.key
            )
            versions = changes.select(*RECENT_VERSIONS.schema.names)
            if stream_time.date() == prev_stream_time.date():
                state_write = RECENT_VERSIONS.upsert(latest_per_key(versions, BY_ID))
            else:
                # Once per day of stream time, rewrite the state table to evict expired transactions.
                known_versions = latest_per_key(
                    warehouse.read(RECENT_VERSIONS).unionByName(versions), BY_ID
                )
                state_write = RECENT_VERSIONS.replace(
                    known_versions.filter(
                        _timestamp_ntz_literal(stream_time) - F.col("arrived_at")
                        <= memory
                    )
                )
            commit(
                ACTIVE_SALES.replace(totals),
                state_write,
                clock=stream_time.isoformat(),
                reached_seq=last_seq,
            )
            batch.show(totals.filter("touched").drop("balance", "touched"))

    return start_job(ACTIVE_SALES.name, sales, warehouse, run, update_totals)


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    return F.expr(f"timestamp_ntz'{timestamp.isoformat()}'")
