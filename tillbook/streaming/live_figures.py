"""Live dashboard metrics, updated from the stream of typed records. Late records are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.analytics.sketches import customer_sketch
from tillbook.functions.clock import day_of, window_start
from tillbook.functions.money import sales_amount, round_to_cents
from tillbook.operators.ranking import top_per_group
from tillbook.operators.totals import CATEGORY, to_balance_deltas
from tillbook.operators.versions import to_sales, filter_valid_changes
from tillbook.session import cached, cached_and_counted
from tillbook.sinks.warehouse import Table, Warehouse
from tillbook.streaming.memory import (
    AGGREGATE_DDL,
    apply_deltas_to_aggregates,
    last_changes,
    compute_net_deltas,
    latest_versions_lookup,
)
from tillbook.streaming.runtime import MicroBatch, RunSettings, start_job

SLIDING_SALES = Table(
    "sliding_sales",
    f"window_start timestamp_ntz, category string, {AGGREGATE_DDL}",
    key=("window_start", "category"),
    live="n_transactions > 0",
)
PRODUCT_SALES = Table(
    "daily_product_sales",
    f"transaction_date date, product_id string, {AGGREGATE_DDL}",
    key=("transaction_date", "product_id"),
    live="n_transactions > 0",
)
LEADERBOARD = Table(
    "leaderboard",
    "transaction_date date, sales_rank int, product_id string, total_sales double, n_transactions bigint",
)
DAILY_BUYERS = Table(
    "daily_buyers", f"{CATEGORY.key_ddl}, approx_customers bigint", CATEGORY.key
)


def start_sliding_sales(
    records: DataFrame,
    warehouse: Warehouse,
    run: RunSettings,
    step_minutes: int = 15,
    steps: int = 4,
) -> StreamingQuery:
    """Maintain sales per category in sliding windows that start every `step_minutes` and span `steps` steps."""
    warehouse.create(SLIDING_SALES)
    sales = filter_valid_changes(records).select(
        "seq",
        "transaction_id",
        window_start("transaction_date", step_minutes).alias("step"),
        F.col("product_category").alias("category"),
        sales_amount().alias("amount"),
    )
    window_starts_sql = ", ".join(
        f"step - INTERVAL {n * step_minutes} MINUTES" for n in range(steps)
    )

    def update_windows(batch: MicroBatch) -> None:
        with last_changes(batch) as (changes, commit):
            step_deltas = compute_net_deltas(changes, ["step", "category"])
            with cached_and_counted(step_deltas) as (n_step_deltas,):
                window_deltas = step_deltas.selectExpr(
                    "*", f"explode(array({window_starts_sql})) AS window_start"
                )
                stored = warehouse.lookup(
                    SLIDING_SALES, window_deltas, steps * n_step_deltas
                )
                windows = apply_deltas_to_aggregates(
                    stored, window_deltas, SLIDING_SALES.key
                )
                commit(SLIDING_SALES.upsert(windows))
                batch.show(windows.drop("balance", "touched"))

    job = SLIDING_SALES.name
    return start_job(
        job,
        sales,
        warehouse,
        run,
        update_windows,
        recall=latest_versions_lookup(job, sales),
    )


def start_leaderboard(
    records: DataFrame, warehouse: Warehouse, run: RunSettings, size: int = 10
) -> StreamingQuery:
    """Maintain each day's top `size` products by sales.

    A correction can change which products make the leaderboard, so the sales of all products
    are stored too, and used to re-rank every day that a batch affects.
    """
    warehouse.create(PRODUCT_SALES, LEADERBOARD)
    sales = to_sales(
        filter_valid_changes(records), "seq", "transaction_id", "product_id"
    ).drop("category")
    day_key = ["transaction_date"]

    def update_leaderboard(batch: MicroBatch) -> None:
        with last_changes(batch) as (changes, commit):
            deltas = to_balance_deltas(changes, PRODUCT_SALES.key)
            # Distinct dates are few enough to collect. The filter is pushed down to Parquet, which skips other days.
            is_affected = F.col("transaction_date").isin(
                [day for (day,) in deltas.select(*day_key).distinct().collect()]
            )
            stored = warehouse.read(PRODUCT_SALES).filter(is_affected)
            with cached(
                apply_deltas_to_aggregates(stored, deltas, PRODUCT_SALES.key)
            ) as aggregates:
                totals = aggregates.filter(PRODUCT_SALES.live).withColumn(
                    "total_sales", round_to_cents("total_sales")
                )
                ranked = top_per_group(
                    totals,
                    day_key,
                    [F.desc("total_sales"), "product_id"],
                    size,
                    "sales_rank",
                )
                other_days = warehouse.read(LEADERBOARD).filter(~is_affected)
                leaderboard = other_days.unionByName(ranked.select(*other_days.columns))
                commit(
                    PRODUCT_SALES.upsert(aggregates.filter("touched")),
                    LEADERBOARD.replace(leaderboard),
                )
                batch.show(LEADERBOARD.fitted(ranked))

    job = LEADERBOARD.name
    return start_job(
        job,
        sales,
        warehouse,
        run,
        update_leaderboard,
        recall=latest_versions_lookup(job, sales),
    )


def start_daily_buyers(
    records: DataFrame, warehouse: Warehouse, run: RunSettings
) -> StreamingQuery:
    """Maintain approximate distinct buyer counts per day and category. The state is one small HLL sketch per group."""
    warehouse.create(DAILY_BUYERS)
    estimates = (
        records.filter("customer_id IS NOT NULL AND product_category IS NOT NULL")
        .groupBy(
            day_of("transaction_date").alias("transaction_date"),
            F.col("product_category").alias("category"),
        )
        .agg(F.hll_sketch_estimate(customer_sketch()).alias("approx_customers"))
    )

    def upsert_estimates(batch: MicroBatch) -> None:
        batch.commit(DAILY_BUYERS.upsert(batch.rows))
        batch.show(batch.rows)

    return start_job(DAILY_BUYERS.name, estimates, warehouse, run, upsert_estimates)
