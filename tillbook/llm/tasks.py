"""Utilities for running NumPy and Arrow code inside Spark tasks."""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.folders import Folder
from tillbook.session import get_shared_folder

# Inputs up to this size may be a single row group, which would be read by a single task.
_SMALL_INPUT_BYTES = 16 << 20
_MIN_TASK_BYTES = 256 << 10
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute Tillbook so Python workers can import it without installing it. Runs once per SparkContext."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).resolve().parents[1]
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as zip_file:
                for source in package_dir.rglob("*.py"):
                    zip_file.writestr(
                        str(source.relative_to(package_dir.parent)), source.read_bytes()
                    )
            folder = Folder(spark, get_shared_folder(spark))
            zip_name = f"tillbook-code-{uuid.uuid4().hex[:12]}.zip"
            folder.write_bytes(zip_name, buffer.getvalue())
            spark.sparkContext.addPyFile(folder.uri(zip_name))
        _shipped_contexts.add(spark.sparkContext)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB for the rest of the session, unless a size is already configured.

    Spark's default lets a batch of texts reach 64 MB, and the JVM and the worker each keep several copies of it.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(2 << 20))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores. Larger inputs are returned as is, without a shuffle."""
    n_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, n_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and n_bytes <= _SMALL_INPUT_BYTES
        else df
    )


def map_batches(df: DataFrame, func, schema: pa.Schema) -> DataFrame:
    """Ship this package to the workers and apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_groups(
    df: DataFrame, keys: Sequence[str], func, schema: pa.Schema
) -> DataFrame:
    """Ship this package to the workers and apply `func` with `applyInArrow`. The caller must limit group sizes."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(
        lambda group: func(group), from_arrow_schema(schema)
    )


def to_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.table(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized slices, each with at most `max_bytes` of `text` excluding its last row."""
    for batch in filter(len, batches):
        row_bytes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        total_bytes = int(row_bytes.sum())
        slice_ids = (
            (np.cumsum(row_bytes) - row_bytes)
            * -(-total_bytes // max_bytes)
            // total_bytes
        )
        for start, stop in pairwise(run_bounds(slice_ids)):
            yield batch.slice(start, stop - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive small batches until they reach `min_bytes`."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(b.nbytes for b in pending) >= min_bytes:
            combined, pending = (
                pa.concat_batches(pending) if len(pending) > 1 else batch
            ), []
            yield combined
    if pending:
        yield pa.concat_batches(pending)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
