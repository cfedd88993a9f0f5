"""End-to-end tests of CLI command workflows."""

import shlex

import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_sorted_tuples
from tests.shops import make_message, make_record, make_sale, get_sample_shop_dir
from tests.streams import MicroBatchSource
from tillbook import cli
from tillbook.functions.wire import SNAKE
from tillbook.ledger import PLAIN_TOTALS
from tillbook.operators.totals import MONTH
from tillbook.schemas import CHANGE_DDL, MESSAGE_DDL
from tillbook.sinks.database import Database, DatabaseSettings
from tillbook.sinks.warehouse import Warehouse


def run_cli(spark, folder, line: str) -> None:
    """Run a CLI command, expanding @ to `folder` and SHOP to the sample shop directory."""
    args = [
        arg.replace("@", f"{folder}/").replace("SHOP", get_sample_shop_dir("sf0.001"))
        for arg in shlex.split(line)
    ]
    cli.main(args, spark)


@pytest.fixture
def tillbook(spark, tmp_path, capsys):
    """Return a function that runs a CLI command against `tmp_path` and returns its stdout."""

    def run(line: str) -> str:
        run_cli(spark, tmp_path, line)
        return capsys.readouterr().out

    return run


def total_sales(folder) -> float:
    return sum(pq.read_table(folder)["total_sales"].to_pylist())


def test_ledger_and_running_sales_totals_match(tillbook, tmp_path):
    assert (
        tillbook("publish --demo 50 --to @camel") == "50 messages delivered, 0 failed\n"
    )
    tillbook(
        "ledger --source @camel --target @books --progress @p1 --once --monitor @readings"
    )
    tillbook(
        "bridge --source @camel --to @snake --target @bridge --progress @p2 --once"
    )
    tillbook("running-sales --source @snake --target @running --progress @p3 --once")
    tillbook("show --target @books sales_per_month --output @booked")
    tillbook("show --target @running running_sales_per_category --output @counted")
    assert (
        0
        < total_sales(tmp_path / "booked")
        == pytest.approx(total_sales(tmp_path / "counted"))
    )
    assert "current" in tillbook("show --target @readings freshness_readings")


def test_dump_is_backfilled_validated_and_indexed(tillbook, topic):
    topic.send(
        [
            make_message(0, make_sale("a", product_category="toys")),
            make_message(1, make_sale("a")),
            make_message(2, "not JSON"),
        ]
    )
    tillbook("dump --source @topic --to @dump --compact")
    tillbook("backfill --dump @dump --target @books")
    assert "kitchenware" not in tillbook("repair --target @books --check-only")
    assert "toys" not in tillbook("show --target @books sales_per_category")
    assert "Oak spoon" in tillbook("search --target @books 'acme OAK'")
    tillbook("reindex --ledger @books --target @index")
    assert tillbook("show --target @index") == "documents\n"
    assert '"product_name":"Oak spoon"' in tillbook("show --target @index documents")


def test_topics_are_ingested_by_name(tillbook, topic):
    topic.send([make_message(1, make_sale())])
    tillbook("ingest --target @books webshop=@topic tills=@empty")
    assert "webshop" in tillbook("show --target @books transactions_of_all_topics")


def test_merge_add_skips_duplicate_batch(tillbook):
    command = "merge add --batch SHOP/txn_changes.parquet --data SHOP --target @books"
    assert tillbook(command) == "" and "had been added before" in tillbook(
        command.replace(".parquet", ".parquet/")
    )


def test_merges_new_records_from_reused_path(spark, tillbook, tmp_path):
    source = MicroBatchSource(spark, tmp_path / "batch", CHANGE_DDL)
    for seq in 1, 2:
        source.send([make_record(seq)])
        assert tillbook("merge ledger --batch @batch --data SHOP --target @books") == ""


def test_publish_and_book_is_idempotent_with_no_index_drift(tillbook, tmp_path):
    command = "publish-and-book --outbox SHOP/txn_outbox.parquet --to @t --target @books --index @index --progress @p"
    for name in "first", "again":
        tillbook(f"{command} --output @{name}")
    assert (
        collect_sorted_tuples(pq.read_table(tmp_path / "first"))
        == collect_sorted_tuples(pq.read_table(tmp_path / "again"))
        != []
    )
    tillbook("compact --target @index")
    tillbook(
        "repair-index --ledger @books --target @index --check-only --output @drift"
    )
    assert not pq.read_table(tmp_path / "drift")


def test_zero_retention_deletes_superseded_files(tillbook, topic):
    topic.send(*([make_message(seq, make_sale())] for seq in range(3)))
    source_args = "--source @topic --source-option maxFilesPerTrigger=1"
    tillbook(f"ledger {source_args} --target @books --progress @p --once --retention 0")
    assert tillbook("show --target @books --unused") == "\n"


@pytest.mark.parametrize("job", cli.STREAMING_JOBS)
def test_streaming_job_supports_console_output(spark, tillbook, tmp_path, job):
    MicroBatchSource(spark, tmp_path / "records", CHANGE_DDL).send([make_record(1)])
    assert "+---" in tillbook(
        f"live {job} --source @records --target @books --progress @p --once --console 5"
    )


def test_fail_fast_exits_with_seq_and_reject_reason(tillbook, topic):
    topic.send([make_message(1, make_sale()), make_message(2, "[]")])
    with pytest.raises(SystemExit, match="seq 2: not_object"):
        tillbook(
            "ledger --source @topic --target @books --progress @progress --fail-fast"
        )


def test_runs_report_by_name(tillbook):
    assert "total_sales" in tillbook("run sales_per_month --data SHOP")


def test_maintenance_commands_update_database(spark, tillbook, topic):
    settings = DatabaseSettings.from_session(spark)
    target_args = f"--target @books --database-url '{settings.url}'"
    topic.send(
        [
            make_message(1, make_sale("a", 1.0)),
            make_message(2, make_sale("b", 2.004), SNAKE),
        ]
    )
    tillbook(f"ledger --source @topic --progress @progress --once {target_args}")
    assert "inserted" in tillbook(f"redrive {target_args}")
    tillbook(f"repair {target_args}")
    assert collect_sorted_tuples(
        Database(spark, settings).read(PLAIN_TOTALS[MONTH])
    ) == [(2024, 1, 3.0)]


def _run_and_count_rows(spark, folder, line, table):
    MicroBatchSource(spark, folder / "topic", MESSAGE_DDL).send(
        [make_message(1, make_sale())]
    )
    MicroBatchSource(spark, folder / "records", CHANGE_DDL).send([make_record(1)])
    run_cli(
        spark,
        folder,
        f"{line} --target @books".replace("ONCE", "--once --progress @progress"),
    )
    warehouse = Warehouse(spark, str(folder / "books"))
    return warehouse.read(warehouse.tables[table]).count()


@pytest.mark.parametrize(
    "line, table",
    [
        ("upsert --source @topic --wire camel ONCE", "transactions"),
        ("index --source @topic ONCE", "documents"),
        (
            "running-sales --daily --source @topic --wire camel ONCE",
            "daily_running_sales_per_category",
        ),
        ("live leaderboard --source @records ONCE", "leaderboard"),
        (
            "postings --source @records --to @t --stored SHOP/stored_transactions.parquet ONCE",
            "postings_last_versions",
        ),
        ("adopt --data SHOP", "sales_per_month"),
        ("merge upsert --batch @records --data SHOP", "merged_transactions"),
        ("merge overwrite --batch @records --data SHOP", "refreshed_category_totals"),
    ],
)
def test_command_populates_target_table(all_cases_at_once, line, table):
    assert all_cases_at_once(_run_and_count_rows) > 0
