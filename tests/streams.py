"""Streaming test helpers for supplying micro-batches and injecting failures."""

import os
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.shops import make_arrow_table
from tillbook.sinks.warehouse import Warehouse


class MicroBatchSource:
    """A file stream source that delivers each list of rows passed to `send` as one micro-batch, in order."""

    def __init__(self, spark: SparkSession, folder: Path, ddl: str):
        self._spark = spark
        self.folder = folder
        self._ddl = ddl
        self._n_sent = 0
        folder.mkdir(parents=True)

    def send(self, *batches: list[dict]) -> None:
        for rows in batches:
            self._n_sent += 1
            staging_path = self.folder.with_name(f"{self.folder.name}.draft")
            pq.write_table(make_arrow_table(rows, self._ddl), staging_path)
            os.utime(staging_path, (self._n_sent, self._n_sent))
            staging_path.rename(self.folder / f"{self._n_sent}.parquet")

    def stream(self) -> DataFrame:
        return (
            self._spark.readStream.schema(self._ddl)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(self.folder))
        )


def drop_shuffle_files(spark: SparkSession) -> None:
    """Unregister all shuffle outputs in a local session to simulate executor loss."""
    spark_env = spark.sparkContext._jsc.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


class SimulatedCrash(RuntimeError):
    pass


class FailingWarehouse(Warehouse):
    """Fails in a job's second batch, either just before the commit or after it but before Spark checkpoints it."""

    def __init__(self, spark: SparkSession, folder: str, after_commit: bool):
        super().__init__(spark, folder)
        self._after_commit = after_commit

    def commit(self, *writes, marks=None):
        is_second_batch = any(
            isinstance(mark, list) and mark[-1] == 1 for mark in (marks or {}).values()
        )
        if self._after_commit or not is_second_batch:
            super().commit(*writes, marks=marks)
        if is_second_batch:
            raise SimulatedCrash


class CacheLossWarehouse(Warehouse):
    """Drops all cached blocks just before each commit to simulate losing every executor."""

    def commit(self, *writes, marks=None):
        java_context = self.spark.sparkContext._jsc
        for rdd_id in java_context.getPersistentRDDs():
            java_context.env().blockManager().master().removeRdd(rdd_id, True)
        super().commit(*writes, marks=marks)


class ShuffleLossWarehouse(CacheLossWarehouse):
    """Also drops shuffle outputs. This would disrupt other jobs mid-stage, so none may run concurrently."""

    def commit(self, *writes, marks=None):
        drop_shuffle_files(self.spark)
        super().commit(*writes, marks=marks)
