"""Topic dumps in JSON Lines format: one line per message, with its `seq`, key, value and arrival time."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.wire import JSON_OPTIONS
from tillbook.schemas import MESSAGE_DDL


def write_dump(messages: DataFrame, path: str) -> None:
    """Write messages unchanged to `path`, which must not already exist."""
    messages.write.options(**JSON_OPTIONS).json(path)


def read_dump(spark: SparkSession, path: str, with_offsets: bool = False) -> DataFrame:
    """Read a dump. A malformed line fails the job, since it indicates a corrupt dump rather than a bad message.

    `with_offsets` adds the ordering columns of a multi-partition topic, which are null for other topics.
    """
    offsets_ddl = (
        ", msg_partition int, msg_offset bigint, arrival timestamp_ntz"
        if with_offsets
        else ""
    )
    return (
        spark.read.schema(MESSAGE_DDL + offsets_ddl)
        .option("mode", "FAILFAST")
        .json(path)
    )
