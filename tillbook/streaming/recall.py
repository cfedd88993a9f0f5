"""Look up the stored rows for each micro-batch's keys in Spark's state store, regardless of table size.

The stream gets a second source: a changelog folder in its checkpoint, to which every batch writes its upserts.
A streaming aggregation keeps the latest row per key, and emits it whenever the key reappears. It pre-aggregates
each task's rows before the shuffle, so a hot key costs no more than any other, and no Python runs on executors.

The table remains the source of truth. If the checkpoint is new, or another writer has modified the table, the job
starts a new *epoch*: it seeds the stream once with the whole table, and ignores the state of earlier epochs.
"""

import json
import uuid
from collections import deque
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.folders import Folder
from tillbook.sinks.warehouse import Table, Warehouse, Write

IS_INPUT_ROW = "_held IS NULL"

_EPOCH_METADATA_FILE = "_epoch.json"
# Marks a checkpoint whose state records when each key was last requested.
_TIMED = "_timed"


class StateLookup(NamedTuple):
    """Specifies the `columns` to look up in a keyed `table` for each key in the `keys` stream."""

    table: Table
    keys: DataFrame
    columns: Sequence[str] = ()


class StateMirror:
    """A replica of one table in the state store, for one run of a job."""

    def __init__(self, recall: StateLookup, warehouse: Warehouse, progress: str):
        self._table = recall.table
        self._keys = recall.keys
        self._warehouse = warehouse
        self._columns = list(recall.columns or recall.table.schema.names)
        self._types = {
            name: recall.table.schema[name].dataType.simpleString()
            for name in self._columns
        }
        self._mark = f"mirror of {recall.table.name}"
        self._folder = Folder(warehouse.spark, f"{progress.rstrip('/')}/recall")
        self._handed: deque[tuple[int, str]] = deque()

        last_planned_id = max(
            map(int, Folder(warehouse.spark, progress).names("offsets")), default=-1
        )
        if last_planned_id < 0:
            self._folder.make(_TIMED)
        self._epoch = self._folder.last_name()
        if not (self._epoch and self._is_in_step(last_planned_id)):
            self._start_epoch(last_planned_id)
        self._last_before_epoch = self._about()["last_batch_before"]

    def joined_to(self, stream: DataFrame) -> DataFrame:
        """Union each batch of `stream` with the stored rows for its keys. `IS_INPUT_ROW` selects the original rows."""
        key = self._table.key
        ddl = ", ".join(
            [
                "_epoch bigint",
                "_batch bigint",
                *(f"{name} {dtype}" for name, dtype in self._types.items()),
            ]
        )
        changelog = stream.sparkSession.readStream.schema(ddl).parquet(
            self._folder.path(), recursiveFileLookup=True
        )
        value_columns = [name for name in self._columns if name not in key]
        # The batch timestamp separates requested keys from those only being updated. If the clock moves backwards,
        # it only emits extra rows. Spark can't change a saved state's schema, so an unmarked checkpoint keeps a flag.
        request_marker = (
            "current_timestamp()" if self._folder.exists(_TIMED) else "true"
        )
        requested_keys = (
            self._keys.select(*key).dropna().withColumn("asked", F.expr(request_marker))
        )
        stored = (
            changelog.selectExpr(
                *key, f"struct(_epoch, _batch, {', '.join(value_columns)}) AS stored"
            )
            .unionByName(requested_keys, allowMissingColumns=True)
            .groupBy(*key)
            .agg(F.expr("max(stored) AS newest"), F.expr("max(asked) AS last_asked"))
            .filter(
                f"last_asked >= {request_marker} AND newest._epoch = {_parse_epoch_number(self._epoch)}"
            )
            .select(
                F.struct(*key, *(f"newest.{name}" for name in value_columns)).alias(
                    "_held"
                )
            )
        )
        return stream.unionByName(stored, allowMissingColumns=True)

    def split(
        self, batch_df: DataFrame, batch_id: int, n_rows: int
    ) -> tuple[DataFrame, DataFrame]:
        """Split a batch into its input rows and the stored rows for their keys, which may include extra keys."""
        while self._handed and self._handed[0][0] < batch_id - 1:
            self._folder.discard(self._handed.popleft()[1])
        input_rows = batch_df.filter(IS_INPUT_ROW).drop("_held")
        if batch_id <= self._last_before_epoch:
            # Spark replays an unfinished batch with its original offsets, which exclude this epoch's seed.
            return input_rows, self._warehouse.lookup(
                self._table, input_rows, n_rows, columns=self._columns
            )
        return input_rows, batch_df.filter(f"NOT {IS_INPUT_ROW}").select("_held.*")

    def hand_over(self, writes: Sequence[Write], batch_id: int) -> None:
        """Write a batch's upserts to the changelog for the next batch. This must finish before they are committed."""
        name = f"{self._epoch}/{batch_id:010d}"
        for write in writes:
            if write.table == self._table and not self._folder.exists(name):
                self._write(self._table.fitted(write.rows), name, batch_id, batch_id)

    def marks(self, batch_id: int) -> dict:
        """Return the marks to commit with a batch, so that the next run can check whether the state is in sync."""
        return {
            self._mark: {
                "epoch": self._epoch,
                "batch": batch_id,
                "version": self._warehouse.version + 1,
            }
        }

    def _is_in_step(self, last_planned_id: int) -> bool:
        """Return whether all of the table's data has been replicated to this checkpoint."""
        latest_parts = self._warehouse.parts(self._table)[-1:]
        metadata = self._about()
        mark = self._warehouse.marks.get(self._mark)
        if mark and mark["epoch"] == self._epoch:
            return mark["batch"] <= last_planned_id and all(
                part.version <= mark["version"] for part in latest_parts
            )
        # Nothing was committed in this epoch, so it can be reused if it contains only its seed.
        has_only_seed = self._folder.names(self._epoch) == ["seed"] * len(latest_parts)
        is_same_seed = metadata.get("seed") == [part.folder for part in latest_parts]
        return (
            has_only_seed
            and is_same_seed
            and metadata["last_batch_before"] < last_planned_id
        )

    def _start_epoch(self, last_planned_id: int) -> None:
        self._epoch = f"{_parse_epoch_number(self._epoch or '0') + 1:010d}-{uuid.uuid4().hex[:12]}"
        latest_parts = self._warehouse.parts(self._table)[-1:]
        if latest_parts:
            self._write(
                self._warehouse.read(self._table, self._columns),
                f"{self._epoch}/seed",
                -1,
                last_planned_id,
            )
        metadata = {
            "seed": [part.folder for part in latest_parts],
            "last_batch_before": last_planned_id,
        }
        staging_name = self._folder.draft(f"{self._epoch}/_draft")
        self._folder.write_text(staging_name, json.dumps(metadata))
        self._folder.publish(staging_name, f"{self._epoch}/{_EPOCH_METADATA_FILE}")

    def _about(self) -> dict:
        """Return the epoch's metadata, or an empty dict if its initialization was interrupted."""
        name = f"{self._epoch}/{_EPOCH_METADATA_FILE}"
        return (
            json.loads(self._folder.read_text(name))
            if self._folder.exists(name)
            else {}
        )

    def _write(
        self, df: DataFrame, name: str, version: int, after_batch_id: int
    ) -> None:
        staging_name = self._folder.draft(f"{self._epoch}/_draft")
        version_exprs = (
            f"{_parse_epoch_number(self._epoch)}L AS _epoch",
            f"{version}L AS _batch",
        )
        df.selectExpr(*version_exprs, *self._columns).write.parquet(
            self._folder.path(staging_name)
        )
        self._folder.publish(staging_name, name)
        self._handed.append((after_batch_id, name))


def _parse_epoch_number(epoch: str) -> int:
    return int(epoch.partition("-")[0])
