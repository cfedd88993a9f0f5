"""Write a stream to a warehouse, applying every micro-batch exactly once.

Spark replays a micro-batch after a failure. Each job therefore commits the batch ID atomically
with its writes, and skips any batch whose ID is already committed.
"""

import json
import logging
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, suppress
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.arrival import is_partitioned, positions_after, with_arrival
from tillbook.session import (
    cached,
    cached_and_counted,
    default_settings,
    new_work_folder,
    is_local_mode,
)
from tillbook.sinks.warehouse import Warehouse, Write
from tillbook.streaming.recall import IS_INPUT_ROW, StateLookup, StateMirror

log = logging.getLogger(__name__)

# Trigger interval at which a continuously running job polls for new messages.
DEFAULT_INTERVAL = "200 milliseconds"

_AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload each batch's changelog instead of a snapshot, and avoid a second read of each key.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunSettings:
    """Settings for running a streaming job.

    `progress` is the checkpoint location. With a trigger `interval`, such as "200 milliseconds", the
    job runs until it is stopped; otherwise, it ends once it has caught up. It prints the first
    `console_rows` rows of each batch.
    """

    progress: str
    interval: str | None = None
    console_rows: int = 0

    @classmethod
    def scratch(cls, spark: SparkSession, **settings: Any) -> "RunSettings":
        """Return settings that start from the earliest message, with a new checkpoint in the cluster's shared folder."""
        return cls(new_work_folder(spark, "progress"), **settings)


@dataclass(frozen=True)
class MicroBatch:
    """The cached rows of an uncommitted batch. `is_first` means no batch has been committed under this checkpoint.

    In a job with a `StateLookup`, `held` contains the stored rows for at least the batch's keys. If the rows have a
    `seq` column, `seq_range` is its minimum and maximum.
    """

    job: str
    query_id: str
    number: int
    is_first: bool
    rows: DataFrame
    n_rows: int
    warehouse: Warehouse
    run: RunSettings
    held: DataFrame | None = None
    mirror: StateMirror | None = None
    seq_range: Sequence[int] = ()
    marks: Mapping[str, Any] = field(default_factory=dict)

    @property
    def name(self) -> str:
        """A unique batch identifier that is stable across replays."""
        return f"{self.query_id}-{self.number:010d}"

    def commit(self, *writes: Write, **marks: Any) -> None:
        """Atomically apply the writes and record the batch as committed."""
        steps = [*writes]
        marks = {**self.marks, **marks, self.job: [self.query_id, self.number]}
        if self.mirror:
            steps.append(partial(self.mirror.hand_over, writes, self.number))
            marks |= self.mirror.marks(self.number)
        self.warehouse.commit(*steps, marks=marks)

    def earlier_mark(self, name: str, default: Any = None) -> Any:
        """Return a mark committed by an earlier batch under the same checkpoint, or `default`."""
        return default if self.is_first else self.warehouse.marks.get(name, default)

    def show(self, df: DataFrame) -> None:
        if self.run.console_rows:
            df.show(self.run.console_rows, truncate=False)


class CheckpointMismatchError(RuntimeError):
    """The tables were populated under another checkpoint, so replaying from the start would double-count."""


def start_job(
    job: str,
    stream: DataFrame,
    warehouse: Warehouse,
    run: RunSettings,
    process_batch: Callable[[MicroBatch], None],
    replay_safe: bool = True,
    recall: StateLookup | None = None,
) -> StreamingQuery:
    """Start a query that passes each new, non-empty micro-batch to `process_batch`, which must call its `commit`.

    A job that isn't `replay_safe` fails if it populated its tables under another checkpoint. Messages from a
    multi-partition topic get an `arrival` column.
    """
    mirror = StateMirror(recall, warehouse, run.progress) if recall else None

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_query_id, last_batch_id = warehouse.marks.get(job, (query_id, -1))
        if last_query_id != query_id:
            if not replay_safe:
                raise CheckpointMismatchError(
                    f"{job}: restore the checkpoint, or start on an empty target"
                )
            last_batch_id = -1
        seq_bounds = ["min(seq)", "max(seq)"] if "seq" in batch_df.columns else []
        # Spark saves a stream's state as its rows are computed, so even a replayed batch must be counted.
        with cached_and_counted(
            batch_df, IS_INPUT_ROW if mirror else "true", seq_bounds
        ) as (n_rows, *seq_range):
            if batch_id <= last_batch_id:
                log.info(
                    "%s: batch %d had been applied before the restart", job, batch_id
                )
            elif n_rows:
                rows, stored = (
                    mirror.split(batch_df, batch_id, n_rows)
                    if mirror
                    else (batch_df, None)
                )
                batch = MicroBatch(
                    job,
                    query_id,
                    batch_id,
                    last_batch_id < 0,
                    rows,
                    n_rows,
                    warehouse,
                    run,
                    stored,
                    mirror,
                    seq_range,
                )
                with _adaptive_execution(
                    batch_df.sparkSession, like=stream.sparkSession
                ):
                    _apply_in_arrival_order(batch, process_batch)
                log.info("%s: applied batch %d of %d rows", job, batch_id, n_rows)

    writer = (
        (mirror.joined_to(stream) if mirror else stream)
        .writeStream.outputMode("update")
        .foreachBatch(on_batch)
    )
    if run.interval:
        writer = writer.trigger(processingTime=run.interval)
    elif not mirror:
        writer = writer.trigger(availableNow=True)
    # Spark never coalesces state store partitions, and the default of 200 overloads a single machine.
    spark = stream.sparkSession
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    defaults = (local_settings if is_local_mode(spark) else {}) | (
        _ROCKSDB_STATE_SETTINGS if mirror else {}
    )
    with default_settings(spark, defaults):
        query = writer.option("checkpointLocation", run.progress).start()
    if mirror and not run.interval:
        # With `availableNow`, a batch would not see the changelog files written by the previous batch.
        threading.Thread(
            target=_stop_once_caught_up, args=(query,), daemon=True
        ).start()
    return query


@contextmanager
def _adaptive_execution(spark: SparkSession, like: SparkSession) -> Iterator[None]:
    """Temporarily copy the AQE setting from `like` for jobs on a cached batch; stateful streams disable AQE."""
    previous_value = spark.conf.get(_AQE_ENABLED_SETTING)
    spark.conf.set(_AQE_ENABLED_SETTING, like.conf.get(_AQE_ENABLED_SETTING))
    try:
        yield
    finally:
        spark.conf.set(_AQE_ENABLED_SETTING, previous_value)


def _apply_in_arrival_order(
    batch: MicroBatch, process_batch: Callable[[MicroBatch], None]
) -> None:
    if not is_partitioned(batch.rows):
        process_batch(batch)
        return
    mark_name = f"{batch.job} positions"
    previous_positions = batch.earlier_mark(mark_name, {})
    with cached(with_arrival(batch.rows, previous_positions, batch.n_rows)) as rows:
        process_batch(
            replace(
                batch,
                rows=rows,
                marks={mark_name: positions_after(rows, previous_positions)},
            )
        )


def _stop_once_caught_up(query: StreamingQuery) -> None:
    """Stop the query when it is idle or, on a busy topic, when a batch reaches the latest offsets as of its start."""

    def wait_until_idle() -> None:
        # The error is raised to the caller that awaits the query.
        with suppress(StreamingQueryException):
            query.processAllAvailable()

    wait_thread = threading.Thread(target=wait_until_idle, daemon=True)
    wait_thread.start()
    while wait_thread.is_alive() and not _reached_latest_offsets(query):
        wait_thread.join(1)
    query.stop()


def _reached_latest_offsets(query: StreamingQuery) -> bool:
    progress = query.lastProgress
    sources = json.loads(progress.json)["sources"] if progress else []
    return any(
        source.get("latestOffset") and source["latestOffset"] == source["endOffset"]
        for source in sources
    )


def catch_up(query: StreamingQuery) -> None:
    """Wait until the query has processed all available data, then stop it. Raises if the query fails."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store for queries started in the block, unless the session already sets a provider."""
    return default_settings(spark, _ROCKSDB_STATE_SETTINGS)
