"""Read and write binary files using Spark's built-in data sources.

This works on any file system that Spark supports, and task retries do not produce duplicate files.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from tillbook.folders import Folder

_PART_NAME = re.compile(r"part-(\d+)-.*c(\d+)\.txt")


def write_files(df: DataFrame, path: str, suffix: str, trailer: bytes) -> None:
    """Write one file per row to the directory `path`, containing its `content` followed by the ASCII `trailer`.

    File names end in `suffix` and sort in row order. The directory must be new or empty.
    """
    folder = Folder(df.sparkSession, path)
    if folder.last_name():
        raise FileExistsError(f"{path} is not empty")
    staging_dir = folder.draft("_draft")
    # The text data source writes string bytes without validation and appends the line separator to each row.
    writer = df.selectExpr("cast(content AS string)").write.option(
        "maxRecordsPerFile", 1
    )
    try:
        writer.text(
            folder.path(staging_dir),
            compression="none",
            lineSep=trailer.decode("ascii"),
        )
        for name in folder.names(staging_dir):
            partition_id, file_idx = map(int, _PART_NAME.fullmatch(name).groups())
            if partition_id or folder.size(f"{staging_dir}/{name}"):
                folder.rename(
                    f"{staging_dir}/{name}",
                    f"{partition_id:08d}-{file_idx:06d}{suffix}",
                )
    finally:
        folder.discard(staging_dir)


def read_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Recursively load files ending in `suffix` as `path`, `length` and `content`. Content is read only if selected."""
    return spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{suffix}", recursiveFileLookup=True
    )
