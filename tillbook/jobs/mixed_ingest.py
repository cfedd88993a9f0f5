"""Merge multiple topics with mixed wire formats into one transactions table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.wire import CAMEL, SNAKE
from tillbook.operators.arrival import version_order
from tillbook.operators.parsing import (
    select_accepted,
    parse_messages,
    select_rejected,
    clear_accepted_text,
)
from tillbook.schemas import TRANSACTION_DDL
from tillbook.session import cached
from tillbook.sinks.warehouse import Table, Warehouse

MERGED_TOPICS = Table(
    "transactions_of_all_topics",
    f"{TRANSACTION_DDL}, topic string, seq bigint, n_messages bigint",
    key=("transaction_id",),
)
TOPIC_QUARANTINE = Table(
    "quarantine_of_all_topics",
    "topic string, seq bigint, msg_value string, reject_reason string",
    key=("topic", "seq"),
)


def ingest_topics(topics: Mapping[str, DataFrame], warehouse: Warehouse) -> None:
    """Write the latest version of each transaction across all topics, and quarantine invalid messages."""
    topic_dfs = (df.withColumn("topic", F.lit(name)) for name, df in topics.items())
    messages = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), topic_dfs
    )
    with cached(clear_accepted_text(parse_messages(messages, CAMEL, SNAKE))) as parsed:
        warehouse.commit(
            MERGED_TOPICS.replace(
                get_latest_across_topics(
                    select_accepted(parsed, "topic", "arrived_at"), list(topics)
                )
            ),
            TOPIC_QUARANTINE.replace(select_rejected(parsed, "topic")),
        )


def get_latest_across_topics(versions: DataFrame, topics: list[str]) -> DataFrame:
    """Return the latest version and the message count for each transaction ID.

    `seq` orders versions only within a topic. Each topic's latest version is then compared by
    arrival time, with ties going to the topic listed first.
    """
    payload = F.struct(*(name for name in versions.columns if name != "transaction_id"))
    latest_per_topic = [
        F.max_by(
            F.struct(
                "arrived_at",
                F.lit(-topic_index).alias("precedence"),
                payload.alias("values"),
            ),
            F.when(F.col("topic") == topic, F.expr(version_order(versions))),
        )
        for topic_index, topic in enumerate(topics)
    ]
    latest = versions.groupBy("transaction_id").agg(
        F.array_max(F.array(*latest_per_topic)).alias("winner"),
        F.count("*").alias("n_messages"),
    )
    return latest.select("transaction_id", "winner.values.*", "n_messages")
