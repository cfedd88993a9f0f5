"""Message ordering for multi-partition topics, where offsets are only comparable within a partition.

A message's `arrival` is the running maximum of `arrived_at` in its partition, ordered by offset. It stays
consistent with offset order even if a clock moves backwards, and is comparable across partitions. The higher `seq`
wins ties; for these topics it encodes the partition, then the offset. Topics with a global sequence number don't
need `arrival`.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ordered import OrderedGroups, RunningMax

MAX_PARTITIONS = 1 << 16
_OFFSET_BITS = 47

# Maps each partition number (as a string) to the last `offset` read and its arrival timestamp (`clock`).
Positions = Mapping[str, Mapping[str, int | str]]


def is_partitioned(messages: DataFrame) -> bool:
    return "msg_partition" in messages.columns


def order_columns(versions: DataFrame) -> list[str]:
    """Return the columns that order versions from oldest to newest."""
    return [name for name in ("arrival", "seq") if name in versions.columns]


def version_order(versions: DataFrame) -> str:
    """Return `order_columns` as a single SQL expression."""
    return "struct(arrival, seq)" if "arrival" in versions.columns else "seq"


def with_seq(messages: DataFrame) -> DataFrame:
    """Prepend a `seq` column that packs `msg_partition` and `msg_offset` into a bigint."""
    seq_sql = f"""if(msg_partition BETWEEN 0 AND {MAX_PARTITIONS - 1} AND msg_offset >> {_OFFSET_BITS} = 0,
        (bigint(msg_partition) << {_OFFSET_BITS}) + msg_offset, raise_error('A partition or offset is out of range'))"""
    return messages.selectExpr(f"{seq_sql} AS seq", "*")


def with_arrival(
    messages: DataFrame,
    prev_positions: Positions | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Deduplicate messages and add `arrival`, resuming each partition from `prev_positions`.

    A message replayed from before those positions gets an arrival no later than its original one, so a duplicate
    never takes precedence.
    """
    groups = OrderedGroups(messages, ["msg_partition"], ["msg_offset"], n_rows)
    positions = F.from_json(
        F.lit(json.dumps(prev_positions or {})),
        "map<string, struct<offset: bigint, clock: string>>",
    )
    position = F.try_element_at(positions, F.col("msg_partition").cast("string"))
    prev_arrival = F.when(
        F.col("msg_offset") >= position["offset"],
        position["clock"].cast("timestamp_ntz"),
    )
    deduplicated = groups.distinct(messages, arrival=RunningMax("arrived_at"))
    return deduplicated.select(
        *messages.columns, F.greatest("arrival", prev_arrival).alias("arrival")
    )


def positions_after(messages: DataFrame, prev_positions: Positions) -> Positions:
    """Return the positions after consuming the output of `with_arrival`. Collects at most `MAX_PARTITIONS` rows."""
    latest = (
        messages.groupBy("msg_partition")
        .agg(F.max("msg_offset"), F.max("arrival").cast("string"))
        .collect()
    )
    updated_positions = {
        str(partition): {"offset": offset, "clock": arrival}
        for partition, offset, arrival in latest
        if offset > prev_positions.get(str(partition), {}).get("offset", -1)
    }
    return {**prev_positions, **updated_positions}
