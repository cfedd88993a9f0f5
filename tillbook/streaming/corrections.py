"""Streaming jobs that compare each typed change record with the transaction's previous version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.wire import with_json_fields
from tillbook.operators.versions import (
    to_sales,
    to_booked_sales,
    filter_valid_changes,
    is_redelivery,
    signed_postings,
)
from tillbook.schemas import TRANSACTION_COLUMNS, VERSION_DDL
from tillbook.sinks.warehouse import Table, Warehouse
from tillbook.sources.topics import Topic
from tillbook.streaming.memory import (
    latest_versions_table,
    linked_to_prior,
    latest_versions_lookup,
)
from tillbook.streaming.runtime import MicroBatch, RunSettings, start_job

EFFECTIVE_CHANGES = Table("real_changes", VERSION_DDL)

_POSTING_DDL = "kind string, transaction_id string, transaction_date date, category string, delta double"


def start_postings(
    records: DataFrame,
    topic: Topic,
    warehouse: Warehouse,
    run: RunSettings,
    stored_df: DataFrame | None = None,
) -> StreamingQuery:
    """Publish signed postings that consumers can sum to get correct totals.

    On the first run, state is bootstrapped from the transactions in `stored_df` so they can also be reversed.
    """
    job_name = "postings"
    sales = to_sales(filter_valid_changes(records), "seq", "transaction_id")
    state_table = latest_versions_table(job_name, sales)
    if stored_df is not None and not warehouse.was_written(state_table):
        warehouse.commit(
            state_table.replace(
                to_booked_sales(stored_df, "transaction_id").withColumn(
                    "seq", F.lit(None)
                )
            )
        )

    def publish_postings(batch: MicroBatch) -> None:
        with linked_to_prior(batch) as (changes, commit):
            postings = signed_postings(changes)
            messages = postings.selectExpr(
                "seq", "transaction_id AS msg_key", "to_json(struct(*)) AS msg_value"
            )
            topic.publish(messages, delivery=batch.name)
            commit()
            batch.show(postings)

    return start_job(
        job_name,
        sales,
        warehouse,
        run,
        publish_postings,
        recall=latest_versions_lookup(job_name, sales),
    )


def decode_postings(messages: DataFrame) -> DataFrame:
    """Parse postings from messages published by `start_postings`."""
    return with_json_fields(
        messages.select("seq", "msg_value"), "msg_value", _POSTING_DDL
    ).drop("msg_value")


def start_redelivery_filter(
    records: DataFrame, warehouse: Warehouse, run: RunSettings
) -> StreamingQuery:
    """Append each change that differs from its transaction's previous version to `EFFECTIVE_CHANGES`."""
    warehouse.create(EFFECTIVE_CHANGES)

    def append_effective_changes(batch: MicroBatch) -> None:
        with linked_to_prior(batch) as (changes, commit):
            effective_changes = changes.filter(~is_redelivery()).drop("prior")
            commit(EFFECTIVE_CHANGES.append(effective_changes))
            batch.show(effective_changes)

    job_name = "redelivery_filter"
    versions = filter_valid_changes(records).select("seq", *TRANSACTION_COLUMNS)
    return start_job(
        job_name,
        versions,
        warehouse,
        run,
        append_effective_changes,
        recall=latest_versions_lookup(job_name, versions),
    )
