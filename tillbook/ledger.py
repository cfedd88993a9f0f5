"""The sales ledger: the latest version of each transaction and three totals tables kept consistent with it.

Each transaction is stored with its position in the source topic. A version is applied only if it is newer
than the stored one, so replays are idempotent and stale out-of-order messages are ignored.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import BALANCE_TYPE
from tillbook.operators.arrival import order_columns
from tillbook.operators.totals import (
    LEVELS,
    AggregationLevel,
    add_balances,
    net_sales,
    init_balances,
)
from tillbook.operators.versions import SALE_COLUMNS, to_sales, latest_with_prior
from tillbook.schemas import TRANSACTION_COLUMNS, TRANSACTION_DDL, VERSION_DDL
from tillbook.session import cached_on_first_use, run_concurrently
from tillbook.sinks.warehouse import Table, Warehouse, Write

TRANSACTIONS = Table(
    "transactions",
    f"{VERSION_DDL}, arrival timestamp_ntz",
    key=("transaction_id",),
    optional=("arrival",),
)
QUARANTINE = Table(
    "quarantine",
    "seq bigint, msg_value string, reject_reason string,"
    " msg_key string, msg_partition int, msg_offset bigint, arrival timestamp_ntz",
    key=("seq",),
    optional=("msg_key", "msg_partition", "msg_offset", "arrival"),
)

# The only columns a booking needs from the stored versions it may replace.
STATE_COLUMNS = ("arrival", "seq", *SALE_COLUMNS)

# Reader-facing schemas of the four tables, here and in a database. They omit the ordering columns and `balance`.
PLAIN_TRANSACTIONS = Table("transactions", TRANSACTION_DDL, key=("transaction_id",))
PLAIN_TOTALS = {
    level: Table(
        f"sales_per_{level.name}", f"{level.key_ddl}, total_sales double", level.key
    )
    for level in LEVELS
}
TOTALS = {
    level: Table(table.name, f"{table.ddl}, balance {BALANCE_TYPE}", table.key)
    for level, table in PLAIN_TOTALS.items()
}


def quarantine_rejects(parsed: DataFrame) -> Write:
    """Build an upsert of rejected messages into the quarantine table, so replays create no duplicates."""
    return QUARANTINE.upsert(parsed.filter("reject_reason IS NOT NULL"))


@dataclass(frozen=True)
class Booking:
    """Pending ledger changes for a batch of versions. Nothing is persisted until `writes` are committed.

    `applied` holds the versions that become current, each with its `replaced_amount` (null for a new id).
    """

    applied: DataFrame
    totals: Mapping[AggregationLevel, DataFrame]

    def writes(self) -> list[Write]:
        # Totals grow with the date range rather than sales volume, so each table is stored as one full snapshot.
        totals = [TOTALS[level].replace(df) for level, df in self.totals.items()]
        return [TRANSACTIONS.upsert(self.applied), *totals]

    def without_order(self) -> "Booking":
        """Clear the ordering columns of versions from outside the ledger's topic, so any message can replace them."""
        return Booking(
            self.applied.drop("arrival").withColumn("seq", F.lit(None)), self.totals
        )

    def changed_rows(self) -> dict[Table, DataFrame]:
        """Return the rows that a replica of the four tables must upsert to stay in sync."""
        totals = {
            PLAIN_TOTALS[level]: df.filter("touched")
            for level, df in self.totals.items()
        }
        return {PLAIN_TRANSACTIONS: self.applied, **totals}


class Ledger:
    """Provides access to the ledger tables in a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def create(self) -> None:
        """Create the tables if they do not exist."""
        self.warehouse.create(TRANSACTIONS, *TOTALS.values(), QUARANTINE)

    def is_new(self) -> bool:
        return not any(
            self.warehouse.was_written(table)
            for table in (TRANSACTIONS, *TOTALS.values())
        )

    def transactions(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return the current versions. For a cheaper read, select only `columns`, which must include the id."""
        return self.warehouse.read(TRANSACTIONS, columns).selectExpr(
            *(columns or TRANSACTION_COLUMNS)
        )

    def totals(self, level: AggregationLevel) -> DataFrame:
        return self.warehouse.read(TOTALS[level]).drop("balance")

    def all_totals(self) -> dict[AggregationLevel, DataFrame]:
        return {level: self.totals(level) for level in LEVELS}

    def plain_totals(self) -> dict[Table, DataFrame]:
        """Return all totals, keyed by their target database table."""
        return {table: self.totals(level) for level, table in PLAIN_TOTALS.items()}

    def quarantine(self, *extra_columns: str) -> DataFrame:
        return self.warehouse.read(QUARANTINE).select(
            "seq", "msg_value", "reject_reason", *extra_columns
        )

    def adopt(
        self, transactions: DataFrame, totals: Mapping[AggregationLevel, DataFrame]
    ) -> None:
        """Bootstrap a new ledger from copies of existing tables. Does nothing if the ledger is already in use.

        Imported transactions have a null `seq`, so any message replaces them.
        """
        if self.is_new():
            self.warehouse.commit(
                TRANSACTIONS.replace(
                    transactions.selectExpr("*", "bigint(NULL) AS seq")
                ),
                *(
                    TOTALS[level].replace(init_balances(df))
                    for level, df in totals.items()
                ),
            )

    def held(self, versions: DataFrame, n_versions: int) -> DataFrame:
        """Look up the stored versions of the ids in `versions` with one table scan. Intended for batch jobs."""
        return self.warehouse.lookup(
            TRANSACTIONS, versions, n_versions, columns=STATE_COLUMNS
        )

    @contextmanager
    def booking(self, versions: DataFrame, stored: DataFrame) -> Iterator[Booking]:
        """Compute the ledger changes for `versions`, given the `STATE_COLUMNS` currently stored for their ids."""
        prior_sales = to_sales(stored, "transaction_id", *order_columns(stored))
        with (
            cached_on_first_use(latest_with_prior(versions, prior_sales)) as latest,
            cached_on_first_use(
                net_sales(to_sales(versions), to_sales(latest, "prior"))
            ) as deltas,
        ):
            # A single job materializes both caches while the three totals are planned concurrently.
            tasks = [
                deltas.count,
                *(partial(self._totals_after, deltas, level) for level in LEVELS),
            ]
            _, *totals = run_concurrently(self.warehouse.spark, call, tasks)
            applied = latest.selectExpr(
                *versions.columns, "prior.amount AS replaced_amount"
            )
            yield Booking(applied, dict(zip(LEVELS, totals)))

    def _totals_after(self, deltas: DataFrame, level: AggregationLevel) -> DataFrame:
        return add_balances(self.warehouse.read(TOTALS[level]), deltas, level)
