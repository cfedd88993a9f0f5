"""Helpers for Spark sessions, shared cluster storage, and caching or checkpointing intermediate results."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column more than doubles micro-batch planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch generates more classes than the default codegen cache holds, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep the last value of a duplicate JSON key. Otherwise the message is treated as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Clusters must configure it; local mode defaults to a temp folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return os.path.join(tempfile.gettempdir(), "tillbook")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/tillbook-{label}-{uuid.uuid4().hex[:12]}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back. Use this instead of `truncate_lineage` for iterative joins.

    A checkpoint inherits its plan's size estimate, and joins multiply those estimates. After a dozen iterations, Spark
    would spend minutes computing estimates with millions of digits. A Parquet table reports its actual size.
    """
    folder = new_work_folder(rows.sparkSession, "pass")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached_on_first_use(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily cache `rows` and unpersist on exit. Lost partitions are recomputed from lineage."""
    # Without this, a cached result keeps every shuffle partition, and a small one is written as many tiny files.
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_and_counted(
    rows: DataFrame, counted: str = "true", also: Sequence[str] = ()
) -> Iterator[Row]:
    """Cache `rows` until exit, yielding the count and the `also` aggregates of rows matching the `counted` predicate.

    The count materializes the cache, so subsequent concurrent jobs don't each recompute the rows.
    """
    with cached_on_first_use(rows):
        yield rows.filter(counted).selectExpr("count(*)", *also).first()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` and unpersist on exit."""
    with cached_and_counted(rows):
        yield rows


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently so that small jobs share the cluster."""
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
