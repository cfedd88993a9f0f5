"""Recovery drills: inject a failure mid-run to verify that data stays consistent and the job recovers on restart."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tillbook.ledger import TOTALS, Ledger
from tillbook.operators.totals import DAY
from tillbook.sinks.warehouse import Warehouse
from tillbook.streaming.relays import start_indexing
from tillbook.streaming.runtime import RunSettings, catch_up
from tillbook.streaming.sales_ledger import LedgerJob


class InjectedFailure(RuntimeError):
    """A failure raised deliberately by a recovery drill."""


class _FailingWarehouse(Warehouse):
    """Fails on the daily totals write in the second batch, while allowing writes to the other tables."""

    stopped = False

    def write_part(self, table, rows, partition_by=()):
        if table == TOTALS[DAY] and self.was_written(table):
            self.stopped = True
            raise InjectedFailure(
                f"Recovery drill: stopped before writing {table.name}"
            )
        return super().write_part(table, rows, partition_by)


def run_until_injected_failure(
    spark: SparkSession, messages: DataFrame, warehouse_path: str, settings: RunSettings
) -> bool:
    """Run the ledger job until the injected failure. Return False if the input is exhausted first."""
    warehouse = _FailingWarehouse(spark, warehouse_path)
    try:
        LedgerJob(Ledger(warehouse)).catch_up(messages, settings)
    except StreamingQueryException:
        if not warehouse.stopped:
            raise
    return warehouse.stopped


class _SingleCommitWarehouse(Warehouse):
    """Accepts the first commit and fails on subsequent ones."""

    n_commits = 0

    def commit(self, *writes, marks=None):
        self.n_commits += 1
        if self.n_commits > 1:
            raise InjectedFailure("Recovery drill: stopped after one batch")
        super().commit(*writes, marks=marks)


def index_one_batch(
    spark: SparkSession, messages: DataFrame, warehouse_path: str, settings: RunSettings
) -> None:
    """Run the indexing job and stop it after its first batch is committed to `warehouse_path`."""
    warehouse = _SingleCommitWarehouse(spark, warehouse_path)
    try:
        catch_up(start_indexing(messages, warehouse, settings))
    except StreamingQueryException:
        if warehouse.n_commits < 2:
            raise
