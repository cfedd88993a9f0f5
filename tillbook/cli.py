"""Command-line interface. Run `python -m tillbook <command> --help` for each command's options."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics.search import search_transactions
from tillbook.functions.wire import WIRE_FORMATS
from tillbook.jobs import merges
from tillbook.jobs.backfill import backfill
from tillbook.jobs.index_drift import find_drift, repair_index
from tillbook.jobs.mixed_ingest import ingest_topics
from tillbook.jobs.publish import publish_outbox
from tillbook.jobs.redrive import redrive
from tillbook.jobs.repair import check_totals, repair_totals
from tillbook.jobs.whole_shop import reconcile_transactions, publish_and_ingest
from tillbook.ledger import TRANSACTIONS, Ledger
from tillbook.operators.compaction import compact_messages
from tillbook.plans.catalog import QUERIES
from tillbook.schemas import CHANGE_DDL, TRANSACTION_DDL
from tillbook.session import build_session
from tillbook.sinks.database import Database, DatabaseSettings
from tillbook.sinks.documents import DocumentIndex, SearchCluster, to_documents
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.demo import generate_demo_outbox
from tillbook.sources.dumps import read_dump, write_dump
from tillbook.sources.tables import OUTBOX_DDL, read_stored_totals, read_table
from tillbook.sources.topics import FolderTopic, Topic, resolve_topic
from tillbook.streaming.corrections import start_postings, start_redelivery_filter
from tillbook.streaming.expiry import start_expiring_totals
from tillbook.streaming.freshness import FreshnessMonitor, observe_position
from tillbook.streaming.late_routing import start_late_routing
from tillbook.streaming.live_figures import (
    start_daily_buyers,
    start_leaderboard,
    start_sliding_sales,
)
from tillbook.streaming.relays import start_bridge, start_indexing, start_upserts
from tillbook.streaming.running_sales import (
    start_daily_running_sales,
    start_running_sales,
)
from tillbook.streaming.runtime import DEFAULT_INTERVAL, RunSettings
from tillbook.streaming.sales_ledger import LedgerJob
from tillbook.streaming.velocity import start_velocity_alerts

PASSWORD_ENV_VAR = "TILLBOOK_DATABASE_PASSWORD"

STREAMING_JOBS = {
    "real-changes": start_redelivery_filter,
    "expiring-totals": start_expiring_totals,
    "late-routing": start_late_routing,
    "sliding-sales": start_sliding_sales,
    "leaderboard": start_leaderboard,
    "velocity-alerts": start_velocity_alerts,
    "daily-buyers": start_daily_buyers,
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, reusing `spark` if a session is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    args.handler(spark or build_session(args.master, dict(args.conf)), args)


def _stream_ledger(spark: SparkSession, args: Arguments) -> None:
    """Maintain current transactions and three totals tables from a topic, retracting superseded versions."""
    index = _get_index(spark, args, args.index) if args.index else None
    job = LedgerJob(
        _get_ledger(spark, args),
        _get_database(spark, args),
        WIRE_FORMATS[args.wire],
        args.fail_fast,
        index,
    )
    query = job.start(
        observe_position(_get_source_topic(args).stream(spark)), _get_run_settings(args)
    )
    try:
        if args.monitor:
            FreshnessMonitor(
                query,
                _get_source_topic(args),
                Warehouse(spark, args.monitor),
                args.stall_seconds,
            ).follow()
        query.awaitTermination()
    except StreamingQueryException:
        if job.halt:
            raise SystemExit(str(job.halt)) from None
        raise


def _stream_running_sales(spark: SparkSession, args: Arguments) -> None:
    """Maintain running sales per category without deduplication, and upsert the transactions."""
    start_query = start_daily_running_sales if args.daily else start_running_sales
    start_query(
        *_get_stream_settings(spark, args),
        _get_database(spark, args),
        WIRE_FORMATS[args.wire],
    ).awaitTermination()


def _stream_transactions(spark: SparkSession, args: Arguments) -> None:
    """Upsert transactions into the target or a database, without maintaining totals."""
    start_upserts(
        *_get_stream_settings(spark, args),
        _get_database(spark, args),
        WIRE_FORMATS[args.wire],
    ).awaitTermination()


def _stream_index(spark: SparkSession, args: Arguments) -> None:
    """Index the latest version of each transaction as a JSON document."""
    start_indexing(
        *_get_stream_settings(spark, args),
        _get_search_cluster(args),
        WIRE_FORMATS[args.wire],
    ).awaitTermination()


def _bridge(spark: SparkSession, args: Arguments) -> None:
    """Republish a topic's accepted messages in another wire format."""
    messages, warehouse, run_settings = _get_stream_settings(spark, args)
    wire_formats = WIRE_FORMATS[args.wire], WIRE_FORMATS[args.to_wire]
    start_bridge(
        messages, resolve_topic(args.to), warehouse, run_settings, *wire_formats
    ).awaitTermination()


def _run_streaming_job(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on a folder of typed records."""
    STREAMING_JOBS[args.job](
        _read_record_stream(spark, args),
        _get_target_warehouse(spark, args),
        _get_run_settings(args),
    ).awaitTermination()


def _publish_postings(spark: SparkSession, args: Arguments) -> None:
    """Publish signed postings from a folder of typed records."""
    stored = (
        spark.read.schema(TRANSACTION_DDL).parquet(args.stored) if args.stored else None
    )
    warehouse = _get_target_warehouse(spark, args)
    start_postings(
        _read_record_stream(spark, args),
        resolve_topic(args.to),
        warehouse,
        _get_run_settings(args),
        stored,
    ).awaitTermination()


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Compute the totals of new transactions and publish the transactions, keyed by ID."""
    if args.outbox:
        outbox = spark.read.schema(OUTBOX_DDL).parquet(args.outbox)
    else:
        outbox = generate_demo_outbox(
            spark, args.demo, datetime.now(UTC).replace(tzinfo=None), args.seed
        )
    report = publish_outbox(outbox, resolve_topic(args.to), WIRE_FORMATS[args.wire])
    print(f"{report.n_delivered} messages delivered, {report.n_failed} failed")
    report.raise_if_failed()


def _publish_and_ingest(spark: SparkSession, args: Arguments) -> None:
    """Publish an outbox, ingest the topic into a ledger and an index, and reconcile every transaction."""
    topic = resolve_topic(args.to)
    ledger = _get_ledger(spark, args)
    index = _get_index(spark, args, args.index)
    outbox = spark.read.schema(OUTBOX_DDL).parquet(args.outbox)
    publish_and_ingest(outbox, topic, ledger, index, RunSettings(args.progress))
    _write_or_show(reconcile_transactions(topic.read(spark), ledger, index), args)


def _dump(spark: SparkSession, args: Arguments) -> None:
    """Archive a topic as JSON Lines."""
    messages = _get_source_topic(args).read(spark)
    write_dump(compact_messages(messages) if args.compact else messages, args.to)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Merge topics with mixed wire formats into one transactions table; ties go to the topic listed first."""
    ingest_topics(
        {name: resolve_topic(address).read(spark) for name, address in args.topic},
        _get_target_warehouse(spark, args),
    )


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Idempotently merge a batch of typed records into a target initialized from the stored tables."""
    warehouse = _get_target_warehouse(spark, args)
    records = spark.read.schema(CHANGE_DDL).parquet(args.batch)
    stored, totals = (
        read_table(spark, args.data, name)
        for name in ("stored_transactions", "stored_category_totals")
    )
    if args.how == "ledger":
        Ledger(warehouse).adopt(stored, read_stored_totals(spark, args.data))
        is_new_batch = merges.merge_into_ledger(records, Ledger(warehouse))
    elif args.how == "upsert":
        merges.initialize_target(warehouse, merges.MERGED_TRANSACTIONS, stored)
        is_new_batch = merges.upsert_records(records, warehouse)
    elif args.how == "overwrite":
        merges.initialize_target(warehouse, merges.REFRESHED_TOTALS, totals)
        is_new_batch = merges.refresh_touched_totals(records, stored, warehouse)
    else:
        merges.initialize_target(warehouse, merges.INCREMENTAL_TOTALS, totals)
        is_new_batch = merges.add_net_sales(records, stored, warehouse)
    if not is_new_batch:
        print(f"The records of {args.batch} had been added before")


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill an entire ledger from a dump in one batch run."""
    backfill(
        read_dump(spark, args.dump, with_offsets=True),
        _get_ledger(spark, args),
        WIRE_FORMATS[args.wire],
    )


def _bootstrap_ledger(spark: SparkSession, args: Arguments) -> None:
    """Bootstrap a new ledger by copying the stored tables from a data folder."""
    transactions = read_table(spark, args.data, "stored_transactions")
    _get_ledger(spark, args).adopt(transactions, read_stored_totals(spark, args.data))


def _redrive(spark: SparkSession, args: Arguments) -> None:
    """Reparse quarantined messages with another wire format and apply the valid ones to the ledger."""
    _write_or_show(
        redrive(
            _get_ledger(spark, args),
            WIRE_FORMATS[args.wire],
            _get_database(spark, args),
        ),
        args,
    )


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Check a ledger's totals against its transactions, repair them, and report the discrepancies."""
    ledger = _get_ledger(spark, args)
    tables = ledger.transactions(), ledger.all_totals()
    findings = (
        check_totals(*tables)
        if args.check_only
        else repair_totals(*tables, ledger.warehouse)
    )
    if args.database_url and not args.check_only:
        _get_database(spark, args).upsert(ledger.plain_totals())
    _write_or_show(findings.filter("status != 'ok'"), args)


def _reindex(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the document index and swap it in once complete, or backfill the live index."""
    index = _get_index(spark, args, args.target)
    (index.put if args.keep_newer else index.rebuild)(
        to_documents(_read_transactions_to_index(spark, args))
    )


def _repair_index(spark: SparkSession, args: Arguments) -> None:
    """Repair only the missing, outdated and orphaned documents of an index, and list them."""
    index = _get_index(spark, args, args.target)
    transactions = _read_transactions_to_index(spark, args)
    drift = (
        find_drift(index.read(), transactions)
        if args.check_only
        else repair_index(index, transactions)
    )
    _write_or_show(drift.select("doc_id", "drift"), args)


def _read_transactions_to_index(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.stored:
        return spark.read.schema(TRANSACTION_DDL).parquet(args.stored)
    warehouse = Warehouse(spark, args.ledger)
    if TRANSACTIONS.name not in warehouse.tables:
        raise SystemExit(f"{args.ledger} holds no ledger")
    return warehouse.read(TRANSACTIONS)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact each target table into a single part to speed up reads."""
    _get_target_warehouse(spark, args).compact()


def _search(spark: SparkSession, args: Arguments) -> None:
    """Find a ledger's most recent transactions that match all search terms in name, brand or category."""
    hits = search_transactions(
        _get_ledger(spark, args).transactions(), args.search, args.rows
    )
    _write_or_show(hits.orderBy("search_text", "hit_rank"), args)


def _show(spark: SparkSession, args: Arguments) -> None:
    """Print or export one table of a target, or list its tables."""
    warehouse = _get_target_warehouse(spark, args)
    if args.unused:
        print("\n".join(warehouse.unused()))
    elif args.table is None:
        print("\n".join(sorted(warehouse.tables)))
    elif args.table in warehouse.tables:
        _write_or_show(
            warehouse.read(warehouse.tables[args.table]).drop("balance"), args
        )
    else:
        raise SystemExit(f"{args.target} has no table {args.table}")


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined job or report on a folder of the shop's tables."""
    _write_or_show(QUERIES[args.name].function(spark, args.data), args)


def _get_source_topic(args: Arguments) -> Topic:
    if args.source_has_offsets:
        return FolderTopic(
            args.source, options=dict(args.source_option), has_offsets=True
        )
    return resolve_topic(args.source, dict(args.source_option))


def _get_target_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.target, args.retention)


def _get_search_cluster(args: Arguments) -> SearchCluster | None:
    return (
        SearchCluster(args.search_nodes, args.search_index)
        if args.search_nodes
        else None
    )


def _get_index(spark: SparkSession, args: Arguments, path: str) -> DocumentIndex:
    return DocumentIndex(
        Warehouse(spark, path, args.retention), _get_search_cluster(args)
    )


def _read_record_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return (
        spark.readStream.schema(CHANGE_DDL)
        .options(**dict(args.source_option))
        .parquet(args.source)
    )


def _get_ledger(spark: SparkSession, args: Arguments) -> Ledger:
    return Ledger(_get_target_warehouse(spark, args))


def _get_run_settings(args: Arguments) -> RunSettings:
    return RunSettings(
        args.progress, None if args.once else args.interval, args.console
    )


def _get_stream_settings(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, Warehouse, RunSettings]:
    return (
        _get_source_topic(args).stream(spark),
        _get_target_warehouse(spark, args),
        _get_run_settings(args),
    )


def _get_database(spark: SparkSession, args: Arguments) -> Database | None:
    if not args.database_url:
        return None
    return Database(
        spark,
        DatabaseSettings(
            args.database_url, args.database_user, os.environ.get(PASSWORD_ENV_VAR)
        ),
    )


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    (
        session,
        source,
        target,
        stream,
        database,
        search,
        index_source,
        destination,
        output,
        data,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(10))
    session.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    session.add_argument("--conf", **key_value_kwargs, help="a Spark setting")
    source.add_argument(
        "--source", required=True, help="kafka://host:port/topic, or a folder"
    )
    source.add_argument(
        "--source-option",
        **key_value_kwargs,
        help="an option of Spark's Kafka or file source",
    )
    source.add_argument(
        "--source-has-offsets",
        action="store_true",
        help="the folder is a copy of a Kafka topic",
    )
    target.add_argument("--target", required=True, help="folder of the tables")
    target.add_argument(
        "--retention",
        type=float,
        default=3600,
        help="seconds to keep files that this run replaces",
    )
    search.add_argument(
        "--search-nodes", help="also send the documents to these Elasticsearch nodes"
    )
    search.add_argument("--search-index", default="transactions")
    index_source_group = index_source.add_mutually_exclusive_group(required=True)
    index_source_group.add_argument(
        "--ledger", help="folder of the ledger whose transactions are indexed"
    )
    index_source_group.add_argument(
        "--stored", help="Parquet table of the transactions that are indexed"
    )
    stream.add_argument("--progress", required=True, help="folder of the checkpoint")
    stream.add_argument(
        "--interval",
        default=DEFAULT_INTERVAL,
        help="time between batches (%(default)s)",
    )
    stream.add_argument("--once", action="store_true", help="end after catching up")
    stream.add_argument(
        "--console", type=int, default=0, metavar="N", help="print N rows of each batch"
    )
    database.add_argument(
        "--database-url", help="JDBC address of a PostgreSQL or Derby database"
    )
    database.add_argument(
        "--database-user", help=f"the password is read from ${PASSWORD_ENV_VAR}"
    )
    destination.add_argument("--to", required=True, help="topic or folder to write to")
    output.add_argument(
        "--output", help="write all rows to this new Parquet folder instead of printing"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="rows to print (%(default)s)"
    )
    data.add_argument(
        "--data", required=True, help="folder of the shop's Parquet tables"
    )

    parser = argparse.ArgumentParser(
        prog="tillbook", description="An online shop's sales books on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents, wire: str | None = None, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[*parents, session],
            help=handler.__doc__,
            description=handler.__doc__,
            **kwargs,
        )
        subparser.set_defaults(handler=handler)
        if wire:
            subparser.add_argument(
                "--wire",
                choices=WIRE_FORMATS,
                default=wire,
                help="wire format (%(default)s)",
            )
        return subparser

    ledger_parser = add_command(
        "ledger", _stream_ledger, source, target, stream, database, search, wire="camel"
    )
    ledger_parser.add_argument(
        "--index", help="folder of a document index to keep from the same stream"
    )
    ledger_parser.add_argument(
        "--fail-fast", action="store_true", help="halt at the first bad message"
    )
    ledger_parser.add_argument(
        "--monitor", help="folder for readings of throughput and lag"
    )
    ledger_parser.add_argument(
        "--stall-seconds",
        type=float,
        default=300,
        help="alert after this long without a batch",
    )
    running_sales_parser = add_command(
        "running-sales",
        _stream_running_sales,
        source,
        target,
        stream,
        database,
        wire="snake",
    )
    running_sales_parser.add_argument(
        "--daily",
        action="store_true",
        help="keep only totals, which restart at midnight",
    )
    add_command(
        "upsert", _stream_transactions, source, target, stream, database, wire="snake"
    )
    add_command("index", _stream_index, source, target, stream, search, wire="camel")
    bridge_parser = add_command(
        "bridge", _bridge, source, destination, target, stream, wire="camel"
    )
    bridge_parser.add_argument("--to-wire", choices=WIRE_FORMATS, default="snake")
    add_command("live", _run_streaming_job, source, target, stream).add_argument(
        "job", choices=STREAMING_JOBS
    )
    postings_parser = add_command(
        "postings", _publish_postings, source, destination, target, stream
    )
    postings_parser.add_argument(
        "--stored", help="Parquet table of transactions from before the stream"
    )

    publish_parser = add_command("publish", _publish, destination, wire="camel")
    publish_parser.add_argument(
        "--seed", type=int, default=0, help="varies the demo transactions"
    )
    publish_source_group = publish_parser.add_mutually_exclusive_group(required=True)
    publish_source_group.add_argument(
        "--outbox", help="Parquet table of new transactions"
    )
    publish_source_group.add_argument(
        "--demo", type=int, metavar="N", help="publish N invented transactions"
    )
    pipeline_parser = add_command(
        "publish-and-book", _publish_and_ingest, destination, target, search, output
    )
    pipeline_parser.add_argument(
        "--outbox", required=True, help="Parquet table of new transactions"
    )
    pipeline_parser.add_argument(
        "--index", required=True, help="folder of the document index"
    )
    pipeline_parser.add_argument(
        "--progress", required=True, help="folder of the checkpoint"
    )
    dump_parser = add_command("dump", _dump, source, destination)
    dump_parser.add_argument(
        "--compact", action="store_true", help="keep only the last message of each key"
    )
    ingest_parser = add_command("ingest", _ingest, target)
    ingest_parser.add_argument(
        "topic", nargs="+", type=_parse_key_value, metavar="NAME=ADDRESS"
    )
    merge_parser = add_command("merge", _merge, data, target)
    merge_parser.add_argument("how", choices=["ledger", "upsert", "add", "overwrite"])
    merge_parser.add_argument(
        "--batch", required=True, help="Parquet table of typed records"
    )
    add_command("backfill", _backfill, target, wire="camel").add_argument(
        "--dump", required=True
    )
    add_command("adopt", _bootstrap_ledger, data, target)
    add_command("redrive", _redrive, target, database, output, wire="snake")
    add_command("repair", _repair, target, database, output).add_argument(
        "--check-only", action="store_true"
    )
    reindex_parser = add_command("reindex", _reindex, index_source, target, search)
    reindex_parser.add_argument(
        "--keep-newer",
        action="store_true",
        help="load into the index instead of replacing it",
    )
    repair_index_parser = add_command(
        "repair-index", _repair_index, index_source, target, search, output
    )
    repair_index_parser.add_argument("--check-only", action="store_true")
    add_command("compact", _compact, target)
    add_command("search", _search, target, output).add_argument("search", nargs="+")
    show_parser = add_command("show", _show, target, output)
    show_parser.add_argument("table", nargs="?")
    show_parser.add_argument(
        "--unused",
        action="store_true",
        help="list the paths that no table needs any more",
    )
    catalog_help = "\n".join(
        f"{name}\n    {query.function.__doc__}" for name, query in QUERIES.items()
    )
    run_parser = add_command(
        "run",
        _run,
        data,
        output,
        epilog=catalog_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run_parser.add_argument("name", choices=QUERIES, metavar="name")
    return parser
