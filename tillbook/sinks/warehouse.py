"""Keyed Parquet tables with atomic multi-table commits.

Parquet can't be updated in place, and transactions must stay consistent with their totals. Every
write therefore goes to a new folder, a *part*, and a small JSON commit file then lists the parts of
each table. A job that fails before publishing that file leaves all tables unchanged.

Upserts are merge-on-read: they write only their own rows, and reads return the latest row per key.
Small parts are compacted automatically to limit their number; large ones are rewritten only by `compact`.
"""

import json
import time
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.folders import Folder
from tillbook.operators.ranking import latest_per_key
from tillbook.operators.skew import prune_to_keys
from tillbook.session import new_work_folder, run_concurrently

SMALL_PART_SETTING = "spark.tillbook.smallPartBytes"

MAX_SMALL_PARTS = 8
_COMMITS = "commits"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and primary key. Key columns must be non-null; a table without a key is append-only.

    For duplicate keys, the row with the greatest `newest_by` values is kept, and ties go to the latest
    write. Rows that fail the SQL predicate `live` are treated as deleted. Writes may omit the
    `optional` columns, which default to null.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    newest_by: str | None = None
    live: str | None = None
    optional: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def fitted(self, rows: DataFrame) -> DataFrame:
        """Select, order and cast the columns of `rows` to match the table schema."""
        missing_columns = set(self.optional) - set(rows.columns)
        format_cast = "cast({} AS {}) AS {}".format
        return rows.selectExpr(
            *(
                format_cast(
                    "NULL" if c.name in missing_columns else c.name,
                    c.dataType.simpleString(),
                    c.name,
                )
                for c in self.schema
            )
        )

    def upsert(self, rows: DataFrame) -> "Write":
        """Return a write that upserts `rows`, which must have at most one row per key."""
        return Write(self, rows, replaces_all=False)

    def append(self, rows: DataFrame) -> "Write":
        """Return a write that appends `rows` to a table without a key."""
        return Write(self, rows, replaces_all=False)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> "Write":
        """Return a write that overwrites the table with `rows`."""
        return Write(self, rows, replaces_all=True, partition_by=tuple(partition_by))


class Write(NamedTuple):
    """A pending write to one table, applied when a warehouse commits it."""

    table: Table
    rows: DataFrame
    replaces_all: bool
    partition_by: tuple[str, ...] = ()


class Part(NamedTuple):
    """An immutable folder of Parquet files."""

    folder: str
    n_bytes: int

    @property
    def version(self) -> int:
        """The version of the commit that added this part."""
        return int(self.folder.rpartition("/v")[2].partition("-")[0])


class ConcurrentWriteError(RuntimeError):
    """Another job has committed to the warehouse since this one opened it."""


class Warehouse:
    """A snapshot of the tables in one folder, taken when opened and updated by this instance's own commits.

    Only one writer is allowed at a time. Parts that it wrote and later superseded are deleted after
    `retention_seconds`, giving readers time to finish. Files from earlier runs are never deleted; see `unused`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, retention_seconds: float = 3600
    ):
        self.spark = spark
        self._folder = Folder(spark, folder)
        self._retention_seconds = retention_seconds
        self._small_bytes = int(spark.conf.get(SMALL_PART_SETTING, str(32 << 20)))
        self._superseded: deque[tuple[float, str]] = deque()
        self.version = self._last_version()
        state = (
            json.loads(self._folder.read_text(_commit_name(self.version)))
            if self.version
            else {}
        )
        self.tables = {
            entry["name"]: _parse_table_entry(entry)
            for entry in state.get("tables", [])
        }
        self._parts = {
            name: [Part(*p[:2]) for p in parts]
            for name, parts in state.get("parts", {}).items()
        }
        self.marks: dict[str, Any] = state.get("marks", {})

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared folder."""
        return cls(spark, new_work_folder(spark, label))

    @property
    def path(self) -> str:
        return self._folder.path()

    def create(self, *tables: Table) -> None:
        """Create any tables that don't exist yet, leaving existing ones unchanged."""
        for table in tables:
            existing = self.tables.get(table.name, table)
            if (existing.key, existing.newest_by) != (table.key, table.newest_by):
                raise ValueError(
                    f"The table {table.name} in {self.path} belongs to another kind of job"
                )
        missing_tables = {
            table: [] for table in tables if table.name not in self.tables
        }
        if missing_tables:
            self._publish(missing_tables, {})

    def parts(self, table: Table) -> list[Part]:
        """Return the table's parts, oldest first."""
        return self._parts.get(table.name, [])

    def was_written(self, table: Table) -> bool:
        return bool(self.parts(table))

    def read(self, table: Table, columns: Sequence[str] = ()) -> DataFrame:
        """Read the table's current snapshot. Later commits don't affect the result.

        Spark can't prune columns through the merge of parts, so pass `columns` when only a few are needed. They
        must include the key and any columns referenced by the table's `newest_by` and `live`.
        """
        parts = self.parts(table)
        if (
            len(parts) < 2
            or not table.key
            or table.newest_by
            or (columns and not _oldest_part_dominates(parts))
        ):
            return _filter_live_rows(table, self._newest(table, parts, columns))
        # Anti-join the oldest part instead of merging it, at the cost of scanning the newer parts twice. Spark
        # can then prune its columns, and avoids shuffling it as long as the newer parts are small.
        unchanged_df = self._newest(table, parts[:1], columns).join(
            self._scan(table, parts[1:]), list(table.key), "left_anti"
        )
        return _filter_live_rows(
            table, self._newest(table, parts[1:], columns).unionByName(unchanged_df)
        )

    def lookup(
        self, table: Table, keys_df: DataFrame, n_keys: int, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Read `columns` for the keys in `keys_df`, filtering before any shuffle. This still scans the table."""
        parts = self.parts(table)
        df = self._scan(table, parts).select(*(columns or table.schema.names), "_part")
        matched_df = prune_to_keys(df, keys_df, table.key, n_keys).select(*df.columns)
        return _filter_live_rows(
            table,
            (
                _deduplicate_by_key(table, matched_df)
                if len(parts) > 1
                else matched_df.drop("_part")
            ),
        )

    def commit(
        self, *steps: Write | Callable[[], None], marks: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit writes to distinct tables, along with `marks` (small JSON metadata values).

        Callables in `steps` run concurrently with the writes, and nothing is committed unless they also succeed.
        """
        results = run_concurrently(
            self.spark,
            lambda step: step() if callable(step) else self._parts_after(step),
            steps,
        )
        self._publish(
            {
                step.table: parts
                for step, parts in zip(steps, results)
                if not callable(step)
            },
            marks or {},
        )

    def save(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite one table and read it back."""
        self.commit(table.replace(rows))
        return self.read(table)

    def compact(self) -> None:
        """Compact each multi-part table into a single part to speed up reads."""
        fragmented_tables = [
            table for table in self.tables.values() if len(self.parts(table)) > 1
        ]
        if fragmented_tables:
            self.commit(
                *(
                    table.replace(self.read(table).hint("rebalance"))
                    for table in fragmented_tables
                )
            )

    def unused(self) -> list[str]:
        """List unreferenced paths. They are safe to delete while no job is reading or writing the warehouse."""
        referenced = {
            part.folder for parts in self._parts.values() for part in parts
        } | {_commit_name(self.version)}
        existing = [
            f"{parent}/{name}"
            for parent in (*self._parts, _COMMITS)
            for name in self._folder.names(parent)
        ]
        return [self._folder.path(name) for name in existing if name not in referenced]

    def write_part(
        self, table: Table, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> Part:
        """Write `rows` to a new part, which is not visible to readers until committed."""
        name = self._folder.draft(f"{table.name}/v{self.version + 1:010d}")
        table.fitted(rows).write.partitionBy(*partition_by).parquet(
            self._folder.path(name)
        )
        return Part(name, self._folder.size(name))

    def _scan(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        """Read all rows of `parts`, adding each part's commit version as a sortable `_part` column."""
        if not parts:
            null_exprs = [
                f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in table.schema
            ]
            return self.spark.sql(
                f"SELECT {', '.join(null_exprs)}, '' AS _part WHERE false"
            )
        reader = self.spark.read.schema(table.ddl).option(
            "recursiveFileLookup", len(parts) > 1
        )
        df = reader.parquet(*(self._folder.path(part.folder) for part in parts))
        version_expr = f"left(substring_index(_metadata.file_path, '/{table.name}/v', -1), 10) AS _part"
        return df.selectExpr(*table.schema.names, version_expr)

    def _newest(
        self, table: Table, parts: Sequence[Part], columns: Sequence[str] = ()
    ) -> DataFrame:
        df = self._scan(table, parts)
        if columns:
            df = df.select(*columns, "_part")
        return (
            _deduplicate_by_key(table, df)
            if table.key and len(parts) > 1
            else df.drop("_part")
        )

    def _parts_after(self, write: Write) -> list[Part]:
        retained_parts = [] if write.replaces_all else self.parts(write.table)
        parts = [
            *retained_parts,
            self.write_part(write.table, write.rows, write.partition_by),
        ]
        older_parts = parts[: -MAX_SMALL_PARTS - 1]
        recent_parts = parts[-MAX_SMALL_PARTS - 1 :]
        if len(recent_parts) <= MAX_SMALL_PARTS or any(
            part.n_bytes > self._small_bytes for part in recent_parts
        ):
            return parts
        df = self._newest(write.table, recent_parts)
        # Keep tombstones as long as an older part may still contain their keys.
        compacted_part = self.write_part(
            write.table,
            (df if older_parts else _filter_live_rows(write.table, df)).hint(
                "rebalance"
            ),
        )
        self._folder.discard(parts[-1].folder)
        return [*older_parts, compacted_part]

    def _last_version(self) -> int:
        name = self._folder.last_name(_COMMITS)
        return int(name.removesuffix(".json")) if name else 0

    def _publish(
        self, updated_parts: Mapping[Table, list[Part]], marks: Mapping[str, Any]
    ) -> None:
        if self._last_version() != self.version:
            raise ConcurrentWriteError(self.path)
        tables = self.tables | {table.name: table for table in updated_parts}
        parts = self._parts | {
            table.name: new_parts for table, new_parts in updated_parts.items()
        }
        marks = {**self.marks, **marks}
        state = {
            "tables": [asdict(table) for table in tables.values()],
            "parts": parts,
            "marks": marks,
        }
        staging_file = self._folder.draft(f"{_COMMITS}/_draft")
        self._folder.write_text(staging_file, json.dumps(state))
        try:
            self._folder.publish(staging_file, _commit_name(self.version + 1))
        except FileExistsError as error:
            raise ConcurrentWriteError(self.path) from error

        superseded = [
            part.folder
            for name, old_parts in self._parts.items()
            for part in old_parts
            if part not in parts[name]
        ]
        superseded.append(_commit_name(self.version))
        self.tables, self._parts, self.marks, self.version = (
            tables,
            parts,
            marks,
            self.version + 1,
        )
        self._retire(superseded)

    def _retire(self, names: Sequence[str]) -> None:
        now = time.monotonic()
        self._superseded.extend((now, name) for name in names)
        while (
            self._superseded and now - self._superseded[0][0] >= self._retention_seconds
        ):
            self._folder.discard(self._superseded.popleft()[1])


def _commit_name(version: int) -> str:
    return f"{_COMMITS}/{version:010d}.json"


def _parse_table_entry(entry: Mapping[str, Any]) -> Table:
    return Table(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in entry.items()
        }
    )


def _oldest_part_dominates(parts: Sequence[Part]) -> bool:
    return parts[0].n_bytes > sum(part.n_bytes for part in parts[1:])


def _deduplicate_by_key(table: Table, df: DataFrame) -> DataFrame:
    order_by = f"struct({table.newest_by}, _part)" if table.newest_by else "_part"
    return latest_per_key(df, table.key, order_by).selectExpr(*df.columns[:-1])


def _filter_live_rows(table: Table, rows: DataFrame) -> DataFrame:
    return rows.filter(table.live) if table.live else rows
