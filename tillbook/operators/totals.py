"""Sales totals per day and category, per day and per month.

A correction moves an amount from one group to another. A group with no remaining transactions is
kept with a total of exactly 0, so that downstream consumers don't retain a stale value.
Amounts are summed without currency conversion.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import (
    balance_amount,
    sum_balances,
    to_balance,
    to_reversal,
)
from tillbook.operators.ranking import latest_per_key
from tillbook.operators.versions import BY_ID, to_sales

KEY_TYPES = {
    "transaction_date": "date",
    "category": "string",
    "year": "int",
    "month": "int",
}


@dataclass(frozen=True)
class AggregationLevel:
    """A grain at which sales are aggregated."""

    name: str
    key: tuple[str, ...]

    @property
    def key_ddl(self) -> str:
        return ", ".join(f"{name} {KEY_TYPES[name]}" for name in self.key)


CATEGORY = AggregationLevel("category", ("transaction_date", "category"))
DAY = AggregationLevel("day", ("transaction_date",))
MONTH = AggregationLevel("month", ("year", "month"))
LEVELS = (CATEGORY, DAY, MONTH)


def with_year_and_month(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "year(transaction_date) AS year", "month(transaction_date) AS month"
    )


def roll_up(
    by_category: DataFrame, level: AggregationLevel, aggregate: Column
) -> DataFrame:
    """Roll up rows from day and category grain to `level`."""
    return with_year_and_month(by_category).groupBy(*level.key).agg(aggregate)


def current_totals(changes: DataFrame, level: AggregationLevel) -> DataFrame:
    """Compute `total_sales` from current versions, for every group that has ever contained a version.

    Each version reverses its predecessor, so only the latest version per id is summed. Superseded
    versions contribute a zero to keep their groups in the output, which needs no shuffle by id.
    """
    sales = with_year_and_month(to_sales(changes, "seq", *BY_ID)).select(
        "seq", *BY_ID, *level.key, "amount"
    )
    current_sales = latest_per_key(sales, BY_ID).select(*level.key, "amount")
    zero_rows = sales.selectExpr(*level.key, "0d AS amount")
    return (
        current_sales.unionByName(zero_rows)
        .groupBy(*level.key)
        .agg(F.sum("amount").alias("total_sales"))
    )


def to_balance_deltas(
    sales: DataFrame, group_cols: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Expand each sale into an addition to its group and a reversal from the group of its `prior`.

    Each row has `extra_cols`, `group_cols`, a `balance`, and `n_transactions` of 1 or -1.
    Deltas with a null in any of `group_cols` belong to no group and are dropped.
    """
    addition = F.struct(
        *group_cols,
        to_balance("amount").alias("balance"),
        F.expr("1L AS n_transactions"),
    )
    reversal = F.struct(
        *(F.expr(f"prior.{name} AS {name}") for name in group_cols),
        to_reversal("prior.amount").alias("balance"),
        F.expr("-1L AS n_transactions"),
    )
    return sales.select(*extra_cols, F.inline(F.array(addition, reversal))).dropna(
        subset=list(group_cols)
    )


def net_sales(batch_sales: DataFrame, latest_sales: DataFrame) -> DataFrame:
    """Compute the net `balance` change for each day and category affected by a batch.

    `batch_sales` contains every version in the batch. `latest_sales` contains those that become
    current, with a `prior` column if they may replace sales from before the batch.
    """
    zero_rows = batch_sales.select(*CATEGORY.key, to_balance("0d").alias("balance"))
    if "prior" in latest_sales.columns:
        deltas = to_balance_deltas(latest_sales, CATEGORY.key).drop("n_transactions")
    else:
        deltas = latest_sales.select(
            *CATEGORY.key, to_balance("amount").alias("balance")
        )
    return (
        deltas.unionByName(zero_rows)
        .groupBy(*CATEGORY.key)
        .agg(sum_balances().alias("balance"))
    )


def init_balances(totals: DataFrame) -> DataFrame:
    """Add the `balance` column required by `add_balances`. Null and non-finite totals are preserved."""
    return totals.withColumn("balance", to_balance("total_sales"))


def add_balances(
    totals: DataFrame, deltas: DataFrame, level: AggregationLevel
) -> DataFrame:
    """Apply `deltas` by day and category to the totals at `level`; `touched` flags the affected rows."""
    existing = totals.selectExpr(
        *level.key, "balance", "total_sales IS NULL AS unknown", "false AS touched"
    )
    incoming = with_year_and_month(deltas).selectExpr(
        *level.key, "balance", "false AS unknown", "true AS touched"
    )
    merged = (
        existing.unionByName(incoming)
        .groupBy(*level.key)
        .agg(
            sum_balances().alias("balance"),
            F.expr("any(unknown) AS unknown"),
            F.expr("any(touched) AS touched"),
        )
    )
    total = F.when(F.expr("NOT unknown"), balance_amount())
    return merged.select(*level.key, total.alias("total_sales"), "balance", "touched")


def union_levels(
    totals: Mapping[AggregationLevel, DataFrame], *extra_cols: str
) -> DataFrame:
    """Union totals tables with a `level` discriminator column; key columns unused by a level are null."""
    return reduce(
        DataFrame.unionByName,
        (
            df.selectExpr(*level_key(level), "total_sales", *extra_cols)
            for level, df in totals.items()
        ),
    )


def level_key(level: AggregationLevel) -> list[str]:
    """Build SQL expressions for `level` and all four key columns, with nulls for those the level doesn't use."""
    columns = [
        name if name in level.key else f"{dtype}(NULL) AS {name}"
        for name, dtype in KEY_TYPES.items()
    ]
    return [f"'{level.name}' AS level", *columns]
