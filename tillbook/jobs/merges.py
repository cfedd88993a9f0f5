"""Merge successive batches of typed records into stored tables.

Each merge looks up the versions it supersedes in its own target, and commits the new versions together with
the resulting totals. A later batch takes precedence regardless of `seq`. Merges are idempotent: batches are
identified by content hash, so resubmitting one is a no-op, at any time and under any name. Each merge function
returns whether the batch was new.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import balance_amount
from tillbook.ledger import Ledger
from tillbook.operators.constraints import satisfies_constraints, find_violations
from tillbook.operators.skew import prune_to_keys
from tillbook.operators.totals import CATEGORY, add_balances, net_sales, init_balances
from tillbook.operators.versions import (
    BY_ID,
    to_sales,
    to_booked_sales,
    filter_valid_changes,
    latest_versions,
    latest_with_prior,
)
from tillbook.schemas import CHANGE_DDL, TRANSACTION_COLUMNS, TRANSACTION_DDL
from tillbook.session import cached
from tillbook.sinks.warehouse import Table, Warehouse, Write

MERGED_TRANSACTIONS = Table(
    "merged_transactions", f"{TRANSACTION_DDL}, action string", key=("transaction_id",)
)
REJECTED_RECORDS = Table(
    "refused_records",
    f"{CHANGE_DDL}, column_name string, violation string, text_length int",
    key=("seq", "column_name"),
)
INCREMENTAL_TOTALS = Table(
    "added_category_totals",
    f"{CATEGORY.key_ddl}, stored_sales double, net_change double, total_sales double",
    CATEGORY.key,
)
REFRESHED_TOTALS = Table(
    "refreshed_category_totals",
    f"{CATEGORY.key_ddl}, total_sales double, action string",
    CATEGORY.key,
)
# Per-group counts of the transactions inserted and updated by the most recent ledger merge.
LAST_MERGE = Table(
    "last_merge",
    f"{CATEGORY.key_ddl}, n_inserted bigint, n_updated bigint",
    CATEGORY.key,
)

# Audit columns record how the last merge affected each row. These are their values for unchanged rows.
_UNCHANGED_ROW_EXPRS = {
    MERGED_TRANSACTIONS: ["'kept' AS action"],
    INCREMENTAL_TOTALS: ["total_sales AS stored_sales", "0d AS net_change"],
    REFRESHED_TOTALS: ["'kept' AS action"],
}

# Write a full snapshot when a batch reaches this fraction of the table's row count, to avoid merge-on-read.
_SNAPSHOT_SHARE = 0.1


def compute_content_hash(df: DataFrame) -> str:
    """Return a hash of the DataFrame's contents that ignores row order and duplicates."""
    hashes = df.select(
        F.xxhash64(*df.columns, *(F.isnull(name) for name in df.columns)).alias("row")
    ).distinct()
    return "{}-{}".format(
        *hashes.selectExpr("count(*)", "hex(coalesce(bit_xor(row), 0))").first()
    )


def initialize_target(warehouse: Warehouse, table: Table, stored: DataFrame) -> None:
    """Seed an upsert, incremental or refresh target with a copy of `stored`, unless it has already been written."""
    if not warehouse.was_written(table):
        warehouse.commit(
            table.replace(stored.selectExpr("*", *_UNCHANGED_ROW_EXPRS[table]))
        )


def merge_into_ledger(records: DataFrame, ledger: Ledger) -> bool:
    """Merge a batch into all four ledger tables, and quarantine records that violate constraints."""
    if not (marker := _new_batch_marker(records, LAST_MERGE, ledger.warehouse)):
        return False
    versions = records.filter(satisfies_constraints()).select(
        "seq", *TRANSACTION_COLUMNS
    )
    with ledger.booking(
        versions, ledger.held(records, records.count()).drop("arrival", "seq")
    ) as update:
        actions = to_sales(
            update.applied, F.expr("replaced_amount IS NULL AS is_new")
        ).groupBy(*CATEGORY.key)
        counts = actions.agg(
            F.expr("count_if(is_new) AS n_inserted"),
            F.expr("count_if(NOT is_new) AS n_updated"),
        )
        rejected_write = REJECTED_RECORDS.upsert(find_violations(records))
        ledger.warehouse.commit(
            *update.without_order().writes(),
            LAST_MERGE.replace(counts),
            rejected_write,
            marks=marker,
        )
    return True


def upsert_records(records: DataFrame, warehouse: Warehouse) -> bool:
    """Upsert a batch into `MERGED_TRANSACTIONS` by ID, and quarantine records that violate constraints."""
    if not (marker := _new_batch_marker(records, MERGED_TRANSACTIONS, warehouse)):
        return False
    row_struct = f"struct({', '.join(TRANSACTION_COLUMNS)})"
    latest = latest_versions(
        records.filter(satisfies_constraints()).select("seq", *TRANSACTION_COLUMNS)
    )
    existing = warehouse.read(MERGED_TRANSACTIONS)
    n_records = records.count()
    is_large_batch = n_records >= _SNAPSHOT_SHARE * existing.count()
    if not is_large_batch:
        # Also rewrite the rows changed by the previous merge, to reset their action to 'kept'.
        previously_changed = existing.filter("action != 'kept'")
        existing = prune_to_keys(
            existing.filter("action = 'kept'"), records, BY_ID, n_records
        ).unionByName(previously_changed)
    merged = (
        latest.selectExpr(*BY_ID, f"{row_struct} AS new")
        .join(existing.selectExpr(*BY_ID, f"{row_struct} AS old"), BY_ID, "full")
        .selectExpr(
            "inline(array(coalesce(new, old)))",
            "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END AS action",
        )
    )
    build_write = (
        MERGED_TRANSACTIONS.replace if is_large_batch else MERGED_TRANSACTIONS.upsert
    )
    warehouse.commit(
        build_write(merged),
        REJECTED_RECORDS.upsert(find_violations(records)),
        marks=marker,
    )
    return True


def add_net_sales(records: DataFrame, stored: DataFrame, warehouse: Warehouse) -> bool:
    """Add the batch's sales to `INCREMENTAL_TOTALS`, net of superseded versions from earlier batches or `stored`."""
    if not (marker := _new_batch_marker(records, INCREMENTAL_TOTALS, warehouse)):
        return False
    existing = warehouse.read(INCREMENTAL_TOTALS).selectExpr(
        *CATEGORY.key, "total_sales AS stored_sales", "true AS is_held"
    )
    with _compute_sales_deltas(records, stored, INCREMENTAL_TOTALS, warehouse) as (
        deltas,
        versions_write,
    ):
        totals = (
            existing.join(deltas, list(CATEGORY.key), "full")
            .withColumn("net_change", F.coalesce(balance_amount(), F.lit(0.0)))
            .selectExpr(
                "*", "if(is_held, stored_sales, 0d) + net_change AS total_sales"
            )
        )
        warehouse.commit(
            INCREMENTAL_TOTALS.replace(totals), versions_write, marks=marker
        )
    return True


def refresh_touched_totals(
    records: DataFrame, stored: DataFrame, warehouse: Warehouse
) -> bool:
    """Recompute the total of each group affected by the batch, and overwrite it in `REFRESHED_TOTALS`.

    A group is affected if it contains one of the batch's changes or a version they supersede.
    """
    if not (marker := _new_batch_marker(records, REFRESHED_TOTALS, warehouse)):
        return False
    prior_sales = _get_current_sales(
        stored, REFRESHED_TOTALS, warehouse
    ).withColumnRenamed("amount", "total_sales")
    existing = warehouse.read(REFRESHED_TOTALS).selectExpr(
        *CATEGORY.key, "total_sales AS held", "true AS is_held"
    )
    with _compute_sales_deltas(records, stored, REFRESHED_TOTALS, warehouse) as (
        deltas,
        versions_write,
    ):
        recomputed = add_balances(init_balances(prior_sales), deltas, CATEGORY).filter(
            "touched"
        )
        totals = recomputed.join(existing, list(CATEGORY.key), "full").selectExpr(
            *CATEGORY.key,
            "if(touched, total_sales, held) AS total_sales",
            "CASE WHEN touched IS NULL THEN 'kept' WHEN is_held THEN 'overwritten' ELSE 'inserted' END AS action",
        )
        warehouse.commit(REFRESHED_TOTALS.replace(totals), versions_write, marks=marker)
    return True


def _new_batch_marker(
    records: DataFrame, table: Table, warehouse: Warehouse
) -> dict[str, bool]:
    """Return the idempotency marker for this batch and table, or an empty dict if it is already committed."""
    marker_key = f"{table.name} has batch {compute_content_hash(records)}"
    return {} if marker_key in warehouse.marks else {marker_key: True}


def _merged_sales_table(totals: Table) -> Table:
    """Return the state table that tracks the latest version of each transaction merged into `totals`."""
    return Table(
        f"{totals.name}_versions",
        f"transaction_id string, {CATEGORY.key_ddl}, amount double",
        tuple(BY_ID),
    )


def _get_current_sales(
    stored: DataFrame, totals: Table, warehouse: Warehouse
) -> DataFrame:
    merged = warehouse.read(_merged_sales_table(totals))
    return (
        to_booked_sales(stored, *BY_ID)
        .join(merged, BY_ID, "left_anti")
        .unionByName(merged)
    )


@contextmanager
def _compute_sales_deltas(
    records: DataFrame, stored: DataFrame, totals: Table, warehouse: Warehouse
) -> Iterator[tuple[DataFrame, Write]]:
    """Yield the batch's net sales delta per group, and the write that upserts its latest versions."""
    sales = to_sales(filter_valid_changes(records), "seq", *BY_ID)
    prior_sales = prune_to_keys(
        _get_current_sales(stored, totals, warehouse), records, BY_ID, records.count()
    )
    with cached(latest_with_prior(sales, prior_sales)) as latest:
        yield net_sales(sales, latest), _merged_sales_table(totals).upsert(latest)
