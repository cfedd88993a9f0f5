"""Producer job that publishes new transactions to the topic."""

import logging
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import expected_total
from tillbook.functions.wire import CAMEL, WireFormat, encode_transaction
from tillbook.operators.ordered import with_monotonic_id
from tillbook.schemas import TRANSACTION_COLUMNS
from tillbook.sources.topics import Topic

log = logging.getLogger(__name__)


class DeliveryReport(NamedTuple):
    """Result of a publish. Spark only acknowledges whole writes, so an `error` marks every message as failed.

    Retrying all messages is safe because the ledger treats a duplicate transaction as a redelivery.
    """

    n_delivered: int
    n_failed: int
    error: Exception | None = None

    def raise_if_failed(self) -> None:
        if self.error:
            raise self.error


def to_messages(outbox: DataFrame, wire_format: WireFormat = CAMEL) -> DataFrame:
    """Encode each new transaction as a message keyed by id, with its computed total and a `place` ordering column.

    Tables are unordered, so rows with the same id are sorted by date, then total (nulls first), then the remaining
    columns. This makes the latest version deterministic, regardless of how the table is stored or read.
    """
    with_totals = outbox.withColumn("total_amount", expected_total())
    sort_columns = list(
        dict.fromkeys(["transaction_date", "total_amount", *TRANSACTION_COLUMNS])
    )
    return with_monotonic_id(with_totals, sort_columns, "place").select(
        "place",
        F.col("transaction_id").alias("msg_key"),
        encode_transaction(wire_format).alias("msg_value"),
    )


def publish_outbox(
    outbox: DataFrame,
    topic: Topic,
    wire_format: WireFormat = CAMEL,
    delivery: str | None = None,
) -> DeliveryReport:
    """Publish every outbox row. The message key keeps a transaction's versions ordered within one partition."""
    n_messages = outbox.count()
    try:
        topic.publish(to_messages(outbox, wire_format), delivery)
    except (Py4JJavaError, PySparkException, OSError) as error:
        log.error("Failed to deliver %d messages: %s", n_messages, error)
        return DeliveryReport(0, n_messages, error)
    log.info("Delivered %d messages", n_messages)
    return DeliveryReport(n_messages, 0)
