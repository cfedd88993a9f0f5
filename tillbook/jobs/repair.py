"""Reconcile the totals tables against their source transactions and repair any discrepancies."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import (
    HALF_CENT,
    balance_amount,
    is_finite,
    sum_balances,
    to_balance,
    round_to_cents,
)
from tillbook.ledger import TOTALS
from tillbook.operators.totals import (
    CATEGORY,
    KEY_TYPES,
    LEVELS,
    AggregationLevel,
    level_key,
    roll_up,
    union_levels,
    with_year_and_month,
)
from tillbook.operators.versions import to_booked_sales
from tillbook.session import truncate_lineage
from tillbook.sinks.warehouse import Warehouse


def check_totals(
    transactions: DataFrame, totals: Mapping[AggregationLevel, DataFrame]
) -> DataFrame:
    """Return `stored_sales`, the recomputed `true_sales` and a `status` for each group at every aggregation level.

    The status is 'missing' if the group is not in the table, 'poisoned' if its total is null or non-finite,
    'ok' if it matches within half a cent, 'orphaned' if it has no transactions, and 'drifted' otherwise.
    """
    return _compare(transactions, totals).drop("balance")


def repair_totals(
    transactions: DataFrame,
    totals: Mapping[AggregationLevel, DataFrame],
    warehouse: Warehouse,
) -> DataFrame:
    """Overwrite the warehouse's three totals tables with recomputed totals and return the `check_totals` report."""
    report = truncate_lineage(_compare(transactions, totals))
    repaired = report.withColumnRenamed("true_sales", "total_sales")
    warehouse.commit(
        *(
            TOTALS[level].replace(repaired.filter(F.col("level") == level.name))
            for level in LEVELS
        )
    )
    return report.drop("balance")


def _compare(
    transactions: DataFrame, totals: Mapping[AggregationLevel, DataFrame]
) -> DataFrame:
    group_keys = ["level", *KEY_TYPES]
    sales = to_booked_sales(transactions).withColumn("balance", to_balance("amount"))
    by_category = roll_up(sales, CATEGORY, sum_balances().alias("balance"))
    level_structs = ", ".join(
        f"struct({', '.join(level_key(level))})" for level in LEVELS
    )
    expected = with_year_and_month(by_category).selectExpr(
        f"inline(array({level_structs}))",
        "double(NULL) AS total_sales",
        "balance",
        "false AS is_stored",
    )
    stored = union_levels(totals).withColumns(
        {"balance": to_balance("0d"), "is_stored": F.lit(True)}
    )
    groups = (
        expected.unionByName(stored)
        .groupBy(*group_keys)
        .agg(
            F.max("total_sales").alias("stored_sales"),
            sum_balances().alias("balance"),
            F.expr("any(is_stored) AS is_stored"),
            F.expr("every(is_stored) AS is_empty"),
        )
        .withColumn("true_sales", round_to_cents(balance_amount()))
    )
    status = (
        F.when(~F.col("is_stored"), "missing")
        .when(~F.coalesce(is_finite("stored_sales"), F.lit(False)), "poisoned")
        .when(F.expr("abs(stored_sales - true_sales)") <= HALF_CENT, "ok")
        .when(F.col("is_empty"), "orphaned")
        .otherwise("drifted")
    )
    return groups.select(
        *group_keys, "stored_sales", "true_sales", status.alias("status"), "balance"
    )
