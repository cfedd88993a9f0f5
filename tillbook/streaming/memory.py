"""State that streaming jobs keep across batches: latest versions, deduplication keys and running aggregates."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import BALANCE_TYPE, balance_amount, sum_balances
from tillbook.operators.ordered import GroupAggregate
from tillbook.operators.skew import LookupTable
from tillbook.operators.totals import to_balance_deltas
from tillbook.operators.versions import BY_ID, latest_with_prior, with_prior_version
from tillbook.session import cached
from tillbook.sinks.warehouse import Table
from tillbook.streaming.recall import StateLookup
from tillbook.streaming.runtime import MicroBatch

AGGREGATE_DDL = f"n_transactions bigint, total_sales double, balance {BALANCE_TYPE}"


def latest_versions_table(job: str, changes: DataFrame) -> Table:
    """Return the table that stores a job's latest change per transaction, with the schema of `changes`."""
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in changes.dtypes)
    return Table(f"{job}_last_versions", ddl, key=("transaction_id",))


def latest_versions_lookup(job: str, changes: DataFrame) -> StateLookup:
    """Return the state lookup that `linked_to_prior` and `last_changes` require."""
    return StateLookup(latest_versions_table(job, changes), changes)


def out_of_order_table(job: str, changes: DataFrame) -> Table:
    """Return the table where an order-dependent job writes changes that arrive out of order."""
    return Table(
        f"{job}_out_of_order", latest_versions_table(job, changes).ddl, key=("seq",)
    )


class LinkedChanges(NamedTuple):
    """A batch's new changes with their `prior` versions, and a `commit` that also stores them for later batches."""

    changes: DataFrame
    commit: Callable[..., None]


def detect_out_of_order_rows(
    batch: MicroBatch,
) -> tuple[DataFrame | None, dict[str, int]]:
    """Return the rows below the `seq` high-water mark (None if there are none), and the mark for the next batch.

    The mark is scoped to the checkpoint, so a replay from the start is not considered out of order.
    """
    mark_name = f"{batch.job} highest seq"
    min_seq, max_seq = batch.seq_range
    prev_max = batch.earlier_mark(mark_name, min_seq)
    return batch.rows.filter(F.col("seq") < prev_max) if min_seq < prev_max else None, {
        mark_name: max(prev_max, max_seq)
    }


@contextmanager
def linked_to_prior(batch: MicroBatch) -> Iterator[LinkedChanges]:
    """Link each change in a batch to the version that it replaces, regardless of when that version arrived.

    Duplicates of a transaction's latest version are dropped. A change that is older than the stored version can no
    longer be applied in order, and is written to the job's `out_of_order_table`.
    """
    late, marks = detect_out_of_order_rows(batch)
    writes = []
    if late is not None:
        stored = LookupTable(batch.held.selectExpr(*BY_ID, "seq AS held_seq"), BY_ID)
        writes.append(
            out_of_order_table(batch.job, late).upsert(
                stored.join_to(late).filter("seq < held_seq").distinct()
            )
        )
    with cached(
        with_prior_version(
            batch.rows, batch.held, batch.n_rows, last_seq=GroupAggregate(F.max, "seq")
        )
    ) as changes:
        writes.append(
            latest_versions_table(batch.job, batch.rows).upsert(
                changes.filter("seq = last_seq")
            )
        )
        yield LinkedChanges(
            changes.drop("last_seq"), partial(batch.commit, *writes, **marks)
        )


@contextmanager
def last_changes(batch: MicroBatch) -> Iterator[LinkedChanges]:
    """Link each transaction's latest change to its stored version, unless that is newer. Input may be in any order."""
    with cached(latest_with_prior(batch.rows, batch.held)) as changes:
        yield LinkedChanges(
            changes,
            partial(
                batch.commit,
                latest_versions_table(batch.job, batch.rows).upsert(changes),
            ),
        )


def deduplicate_keep_first(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream in update mode, keeping the first row per key.

    Unlike `dropDuplicates`, this takes the lowest `seq` within a batch, and pre-aggregates a hot key's
    rows before the shuffle. A key is new if it was first and last seen in the same batch.
    """
    first_value_exprs = [
        F.expr(f"min_by({name}, seq) AS {name}")
        for name in stream.columns
        if name not in keys
    ]
    first_rows = (
        stream.withColumn("_batch", F.current_timestamp())
        .groupBy(*keys)
        .agg(*first_value_exprs, F.expr("min(_batch) = max(_batch) AS _is_new"))
    )
    return first_rows.filter("_is_new").drop("_is_new")


def compute_net_deltas(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the net `n_transactions` and `balance` per group, adding changes and retracting their prior versions."""
    return to_balance_deltas(changes, keys).groupBy(*keys).agg(*_aggregate_sum_exprs())


def _aggregate_sum_exprs() -> list[Column]:
    return [
        F.sum("n_transactions").alias("n_transactions"),
        sum_balances().alias("balance"),
    ]


def apply_deltas_to_aggregates(
    stored: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `deltas` to the `stored` aggregates (see `AGGREGATE_DDL`); `touched` flags the affected groups."""
    columns = [*keys, "n_transactions", "balance"]
    return (
        stored.selectExpr(*columns, "false AS touched")
        .union(deltas.selectExpr(*columns, "true AS touched"))
        .groupBy(*keys)
        .agg(*_aggregate_sum_exprs(), F.expr("any(touched) AS touched"))
        .withColumn("total_sales", balance_amount())
    )
