"""Freshness monitoring for streaming jobs: throughput, consumer lag and stall detection."""

import json
import logging
import threading
import time
from collections.abc import Callable
from datetime import UTC, datetime
from queue import SimpleQueue
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillbook.sinks.warehouse import Table, Warehouse
from tillbook.sources.topics import Topic

log = logging.getLogger(__name__)

FRESHNESS_READINGS = Table(
    "freshness_readings",
    "read_at timestamp_ntz, batch_id bigint, n_messages bigint, batch_seconds double,"
    " messages_per_second double, applied_seq bigint, n_pending bigint, lag_seconds double, status string",
)

_POSITION_OBSERVATION = "position"
_FINAL_EVENTS_TIMEOUT_SECONDS = 30


class FreshnessReading(NamedTuple):
    """A row of `FRESHNESS_READINGS`. `status` is 'current', 'behind' or 'stalled'.

    `lag_seconds` is the gap between the latest arrival time in the topic and the latest one processed.
    Stall readings have no `batch_id`, and their `batch_seconds` is the time elapsed without progress.
    """

    read_at: datetime
    batch_id: int | None
    n_messages: int
    batch_seconds: float
    messages_per_second: float
    applied_seq: int | None
    n_pending: int
    lag_seconds: float | None
    status: str


def observe_position(messages: DataFrame) -> DataFrame:
    """Attach the observed metrics that `FreshnessMonitor` needs to track the stream's position per batch."""
    metric_exprs = (
        "count(*) AS n",
        "min(seq) AS first_seq",
        "max(seq) AS seq",
        "string(max(arrived_at)) AS arrived_at",
    )
    return messages.observe(_POSITION_OBSERVATION, *map(F.expr, metric_exprs))


class _ProgressListener(StreamingQueryListener):
    """Queues the progress of each batch of one query, and None for each idle event."""

    def __init__(self, run_id: str):
        self._run_id = run_id
        self.queue: SimpleQueue[StreamingQueryProgress | None] = SimpleQueue()
        self.ended = threading.Event()

    def onQueryProgress(self, event):
        if str(event.progress.runId) == self._run_id:
            self.queue.put(event.progress)

    def onQueryIdle(self, event):
        if str(event.runId) == self._run_id:
            self.queue.put(None)

    def onQueryStarted(self, event):
        pass

    def onQueryTerminated(self, event):
        if str(event.runId) == self._run_id:
            self.ended.set()


def _log_stall(reading: FreshnessReading) -> None:
    log.error(
        "Stalled: no batch for %.0f s while %d messages wait",
        reading.batch_seconds,
        reading.n_pending,
    )


class FreshnessMonitor:
    """Monitors one query and appends its readings to a warehouse, which must be separate from the query's own.

    A job is stalled if it fails, or if it completes no batch for `stall_seconds` while a trigger is active
    or messages are pending. `alert` is called once per stall.
    """

    def __init__(
        self,
        query: StreamingQuery,
        topic: Topic,
        warehouse: Warehouse,
        stall_seconds: float = 300,
        alert: Callable[[FreshnessReading], None] = _log_stall,
    ):
        self._query = query
        self._gauge = topic.gauge(warehouse.spark)
        self._warehouse = warehouse
        self._stall_seconds = stall_seconds
        self._alert = alert
        self._batch_id = -1
        self._applied_seq: int | None = None
        self._applied_arrival: datetime | None = None
        self._waiting_since = time.monotonic()
        self._stalled = False
        self._events = _ProgressListener(str(query.runId))
        warehouse.spark.streams.addListener(self._events)
        if not query.isActive:
            self._events.ended.set()
        self._before_listening = query.recentProgress

    def follow(self, poll_seconds: float = 10) -> None:
        """Record readings until the query terminates. If it fails, alert and raise its exception."""
        self._warehouse.create(FRESHNESS_READINGS)
        try:
            while not self._query.awaitTermination(poll_seconds):
                self.poll()
        finally:
            self.close()

    def close(self) -> None:
        """Remove the listener and record the final readings."""
        if not self._query.isActive:
            # Listener events are asynchronous. Wait for the termination event, which follows all progress events.
            self._events.ended.wait(_FINAL_EVENTS_TIMEOUT_SECONDS)
        self._warehouse.spark.streams.removeListener(self._events)
        self.poll()

    def poll(self) -> list[FreshnessReading]:
        """Record a reading for each batch completed since the last poll, plus one if the job has stalled."""
        events, self._before_listening = self._before_listening, []
        events += [self._events.queue.get() for _ in range(self._events.queue.qsize())]
        readings = []
        for progress in events:
            if progress is None:
                self._gauge.caught_up()
            elif progress.batchId <= self._batch_id:
                continue
            elif (
                metrics := progress.observedMetrics.get(_POSITION_OBSERVATION)
            ) and metrics["n"]:
                readings.append(self._read_batch(progress, metrics))
            self._waiting_since, self._stalled = time.monotonic(), False
        if stall := self._find_stall():
            readings.append(stall)
            self._alert(stall)
        if readings:
            readings_json = F.lit(
                json.dumps([reading._asdict() for reading in readings], default=str)
            )
            rows = F.inline(
                F.from_json(
                    readings_json, f"array<{FRESHNESS_READINGS.schema.simpleString()}>"
                )
            )
            self._warehouse.commit(
                FRESHNESS_READINGS.append(
                    self._warehouse.spark.range(0, 1, 1, 1).select(rows)
                )
            )
        return readings

    def _read_batch(
        self, progress: StreamingQueryProgress, metrics: Row
    ) -> FreshnessReading:
        latest_arrival = datetime.fromisoformat(metrics["arrived_at"])
        self._batch_id = progress.batchId
        self._applied_seq = metrics["seq"]
        self._applied_arrival = max(
            latest_arrival, self._applied_arrival or latest_arrival
        )
        self._gauge.applied(
            metrics["n"], metrics["first_seq"], json.loads(progress.json)["sources"][0]
        )
        return self._reading(
            progress.batchId, metrics["n"], progress.batchDuration / 1000
        )

    def _find_stall(self) -> FreshnessReading | None:
        has_failed = self._query.exception() is not None
        if self._stalled or not (has_failed or self._query.isActive):
            return None
        reading = self._reading(None, 0, time.monotonic() - self._waiting_since)
        if not (
            has_failed or reading.n_pending or self._query.status["isTriggerActive"]
        ):
            self._waiting_since = time.monotonic()
        elif has_failed or reading.batch_seconds >= self._stall_seconds:
            self._stalled = True
            return reading._replace(status="stalled")
        return None

    def _reading(
        self, batch_id: int | None, n_messages: int, batch_seconds: float
    ) -> FreshnessReading:
        backlog = self._gauge.backlog()
        lag_seconds = None if backlog.n_messages else 0.0
        if backlog.n_messages and self._applied_arrival:
            lag_seconds = max(
                0.0, (backlog.newest_arrival - self._applied_arrival).total_seconds()
            )
        return FreshnessReading(
            read_at=datetime.now(UTC).replace(tzinfo=None),
            batch_id=batch_id,
            n_messages=n_messages,
            batch_seconds=batch_seconds,
            messages_per_second=n_messages / batch_seconds if batch_seconds else 0.0,
            applied_seq=self._applied_seq,
            n_pending=backlog.n_messages,
            lag_seconds=lag_seconds,
            status="behind" if backlog.n_messages else "current",
        )
