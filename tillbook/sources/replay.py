"""Replay an archived log as a stream, in its original order.

Archives are unsorted, so a temporary range-partitioned copy is kept in the shared folder for the duration of the
replay. Each micro-batch reads at most one file per core, so larger archives produce more batches.
"""

import math
import time
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillbook.folders import Folder
from tillbook.operators.arrival import with_seq
from tillbook.operators.ordered import OrderedGroups, RunningMax
from tillbook.session import get_shared_folder, run_concurrently
from tillbook.sources.tables import (
    MAX_TASK_BYTES,
    MIN_TASK_BYTES,
    read_table,
    get_table_size_bytes,
)

MIN_BATCHES_SETTING = "spark.tillbook.minReplayBatches"


def replay_log(
    spark: SparkSession, data_dir: str, table_name: str, columns: Sequence[str] = ()
) -> AbstractContextManager[DataFrame]:
    """Stream a log in micro-batches of ascending `seq` ranges, optionally selecting only `seq` and `columns`."""
    log_df = read_table(spark, data_dir, table_name)
    # The file row index breaks ties, so a heavily duplicated seq can still be split across range partitions.
    indexed_df = log_df.select(
        *(["seq", *columns] if columns else log_df.columns), "_metadata.row_index"
    )
    return _stream_in_ranges(
        indexed_df,
        ["seq", "row_index"],
        get_table_size_bytes(spark, data_dir, table_name),
    )


def replay_partitioned_topic(
    spark: SparkSession, data_dir: str, table_name: str
) -> AbstractContextManager[DataFrame]:
    """Stream a multi-partition topic in offset order per partition, interleaving partitions by `fetched_at`."""
    log_df = with_seq(
        read_table(spark, data_dir, table_name).select("*", "_metadata.row_index")
    )
    scheduled_df = OrderedGroups(
        log_df, ["msg_partition"], ["msg_offset", "row_index"]
    ).annotate(log_df, due=RunningMax("fetched_at"))
    scheduled_df = scheduled_df.select(*log_df.columns, "due").drop("fetched_at")
    return _stream_in_ranges(
        scheduled_df,
        ["due", "seq", "row_index"],
        get_table_size_bytes(spark, data_dir, table_name),
    )


@contextmanager
def _stream_in_ranges(
    rows: DataFrame, order: Sequence[str], n_bytes: int
) -> Iterator[DataFrame]:
    """Stream `rows` range-partitioned by the `order` columns, dropping all of those except `seq`."""
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_batches = max(
        int(spark.conf.get(MIN_BATCHES_SETTING, "3")),
        math.ceil(n_bytes / n_cores / MAX_TASK_BYTES),
    )
    files_per_batch = min(n_cores, 1 + n_bytes // n_batches // MIN_TASK_BYTES)

    partitioned_df = rows.repartitionByRange(n_batches * files_per_batch, *order).drop(
        *(set(order) - {"seq"})
    )
    shared_folder = Folder(spark, get_shared_folder(spark))
    staging_dir = shared_folder.draft("tillbook-replay")
    try:
        replay_folder = Folder(spark, shared_folder.path(f"{staging_dir}/ranges"))
        partitioned_df.write.option("maxRecordsPerFile", 0).parquet(
            replay_folder.path()
        )
        file_names = sorted(
            replay_folder.names(), key=lambda name: int(name.split("-")[1])
        )
        # Spark's file source processes files by modification time, oldest first.
        if not _set_ordered_mtimes(replay_folder, file_names):
            files, replay_folder = [
                replay_folder.path(name) for name in file_names
            ], Folder(spark, shared_folder.path(f"{staging_dir}/batches"))
            _rewrite_in_order(spark, files, files_per_batch, replay_folder)
        reader = spark.readStream.schema(partitioned_df.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        yield reader.parquet(replay_folder.path(), recursiveFileLookup=True)
    finally:
        shared_folder.discard(staging_dir)


def _set_ordered_mtimes(folder: Folder, file_names: Sequence[str]) -> bool:
    """Set ascending mtimes one second apart, the resolution of some file systems. Return False if they are ignored."""
    first_mtime_ms = (folder.modified(file_names[0]) // 1000 - len(file_names)) * 1000
    for index, name in enumerate(file_names):
        folder.set_modified(name, first_mtime_ms + 1000 * index)
        if not index and folder.modified(name) != first_mtime_ms:
            return False
    return True


def _rewrite_in_order(
    spark: SparkSession, files: Sequence[str], files_per_batch: int, target: Folder
) -> None:
    """Rewrite the files in batches one second apart, for object stores where mtime is always the write time."""

    def rewrite_file(index: int) -> None:
        writer = (
            spark.read.parquet(files[index])
            .coalesce(1)
            .write.option("maxRecordsPerFile", 0)
        )
        writer.parquet(target.path(str(index)))

    for start in range(0, len(files), files_per_batch):
        run_concurrently(
            spark, rewrite_file, range(len(files))[start : start + files_per_batch]
        )
        time.sleep(1)
