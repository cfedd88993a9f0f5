"""End-to-end pipeline from the outbox, through the topic, to the ledger and the document index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import day_of
from tillbook.functions.wire import with_json_fields
from tillbook.jobs.merges import compute_content_hash
from tillbook.jobs.publish import publish_outbox
from tillbook.ledger import Ledger
from tillbook.operators.skew import LookupTable
from tillbook.operators.totals import DAY
from tillbook.operators.versions import BY_ID
from tillbook.sinks.documents import DocumentIndex
from tillbook.sources.topics import Topic
from tillbook.streaming.runtime import RunSettings
from tillbook.streaming.sales_ledger import LedgerJob


def publish_and_ingest(
    outbox: DataFrame,
    topic: Topic,
    ledger: Ledger,
    index: DocumentIndex,
    settings: RunSettings,
) -> None:
    """Publish the outbox, then ingest all new topic messages into the ledger and the index.

    Safe to rerun after an interruption: a folder topic skips an already published outbox, and the stream resumes.
    """
    publish_outbox(
        outbox, topic, delivery=f"outbox-{compute_content_hash(outbox)}"
    ).raise_if_failed()
    LedgerJob(ledger, index=index).catch_up(topic.stream(outbox.sparkSession), settings)


def reconcile_transactions(
    messages: DataFrame, ledger: Ledger, index: DocumentIndex
) -> DataFrame:
    """Return published and rejected counts per message key, with the values stored in the ledger and the index."""

    def count_by_key(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(F.col("msg_key").alias("transaction_id")).agg(
            F.count("*").alias(alias)
        )

    booked = ledger.transactions().selectExpr(
        *BY_ID, "transaction_date", "total_amount AS booked_amount"
    )
    daily_totals = LookupTable(ledger.totals(DAY).toDF("day", "day_sales"), ["day"])
    indexed = with_json_fields(index.read(), "document", "total_amount double")
    return (
        count_by_key(messages, "n_published")
        .join(count_by_key(ledger.quarantine("msg_key"), "n_rejected"), BY_ID, "left")
        .join(
            daily_totals.join_to(
                booked.withColumn("day", day_of("transaction_date")), "left"
            ),
            BY_ID,
            "left",
        )
        .join(
            indexed.selectExpr(
                "doc_id AS transaction_id", "total_amount AS indexed_amount"
            ),
            BY_ID,
            "left",
        )
        .fillna(0, "n_rejected")
        .select(
            *BY_ID,
            "n_published",
            "n_rejected",
            "transaction_date",
            "booked_amount",
            "indexed_amount",
            "day_sales",
        )
    )
