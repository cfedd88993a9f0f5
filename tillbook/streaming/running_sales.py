"""The second job: running sales per category, with no deduplication or retractions.

It needs no per-transaction state, only one total per category. Totals are dated by message arrival
time, not event time. If started without its checkpoint, the job recounts from 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.wire import SNAKE, WireFormat
from tillbook.ledger import QUARANTINE, quarantine_rejects
from tillbook.operators.arrival import order_columns
from tillbook.operators.parsing import select_accepted, parse_messages
from tillbook.operators.totals import CATEGORY
from tillbook.sinks.database import Database
from tillbook.sinks.warehouse import Table, Warehouse, Write
from tillbook.streaming.relays import start_upserts
from tillbook.streaming.runtime import MicroBatch, RunSettings, start_job

# The ledger increments its totals while this job overwrites them, so they never share a table.
RUNNING_SALES = Table(
    "running_sales_per_category",
    f"{CATEGORY.key_ddl}, total_sales double",
    CATEGORY.key,
)
DAILY_RUNNING_SALES = Table(
    "daily_running_sales_per_category", RUNNING_SALES.ddl, CATEGORY.key
)


def start_running_sales(
    messages: DataFrame,
    warehouse: Warehouse,
    run: RunSettings,
    database: Database | None = None,
    wire: WireFormat = SNAKE,
) -> StreamingQuery:
    """Upsert the transactions, and maintain one running total per category, dated by its first message."""
    _create_table(RUNNING_SALES, warehouse, database)

    def update_totals(batch: MicroBatch) -> list[Write]:
        sales = _select_delivered_sales(batch.rows)
        if not batch.is_first:
            sales = sales.unionByName(
                warehouse.read(RUNNING_SALES), allowMissingColumns=True
            )
        # A stored total has a null seq, so it sorts first and keeps its date.
        totals = sales.groupBy("category").agg(
            F.min_by("transaction_date", F.struct(*order_columns(sales))).alias(
                "transaction_date"
            ),
            F.sum("total_sales").alias("total_sales"),
        )
        if database:
            database.upsert({RUNNING_SALES: totals})
        return [RUNNING_SALES.replace(totals)]

    return start_upserts(messages, warehouse, run, database, wire, also=update_totals)


def start_daily_running_sales(
    messages: DataFrame,
    warehouse: Warehouse,
    run: RunSettings,
    database: Database | None = None,
    wire: WireFormat = SNAKE,
) -> StreamingQuery:
    """Maintain running totals per category in Spark's state store, resetting at midnight."""
    _create_table(DAILY_RUNNING_SALES, warehouse, database)
    warehouse.create(QUARANTINE)
    parsed = parse_messages(messages, wire)
    totals = (
        _select_delivered_sales(parsed)
        .groupBy(*CATEGORY.key)
        .agg(F.sum("total_sales").alias("total_sales"))
    )
    rejects = parsed.filter("reject_reason IS NOT NULL").select(
        F.struct(*messages.columns, "reject_reason").alias("bad")
    )

    def upsert_totals(batch: MicroBatch) -> None:
        updated = batch.rows.filter("bad IS NULL").drop("bad")
        if database:
            database.upsert({DAILY_RUNNING_SALES: updated})
        batch.commit(
            DAILY_RUNNING_SALES.upsert(updated),
            quarantine_rejects(batch.rows.select("bad.*").distinct()),
        )
        batch.show(updated)

    totals_and_rejects = totals.unionByName(rejects, allowMissingColumns=True)
    return start_job(
        DAILY_RUNNING_SALES.name, totals_and_rejects, warehouse, run, upsert_totals
    )


def _create_table(
    table: Table, warehouse: Warehouse, database: Database | None
) -> None:
    warehouse.create(table)
    if database:
        database.create(table)


def _select_delivered_sales(parsed: DataFrame) -> DataFrame:
    return select_accepted(parsed, "arrived_at").selectExpr(
        *order_columns(parsed),
        "date(arrived_at) AS transaction_date",
        "product_category AS category",
        "total_amount AS total_sales",
    )
