from datetime import datetime
from itertools import pairwise

import pytest

from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.shops import (
    NOON,
    generate_skewed_dirty_shop,
    make_message,
    make_record,
    get_sample_shop_dir,
    write_shop,
)
from tillbook import session
from tillbook.folders import Folder
from tillbook.schemas import MESSAGE_DDL
from tillbook.sources.demo import CHOICES, generate_demo_outbox
from tillbook.sources.dumps import read_dump, write_dump
from tillbook.sources.replay import MIN_BATCHES_SETTING, replay_log
from tillbook.sources.tables import read_repartitioned, read_table
from tillbook.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
    resolve_topic,
)


def test_address_resolves_to_kafka_or_folder_topic():
    assert resolve_topic("hdfs:///topics/sales") == FolderTopic("hdfs:///topics/sales")
    assert (
        resolve_topic("kafka://a:9092").write_options()["topic"]
        == "financial_transactions"
    )
    assert resolve_topic(
        "kafka://a:9092,b:9092/sales", {"kafka.group.id": "books"}
    ).read_options() == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "sales",
        "startingOffsets": "earliest",
        "kafka.group.id": "books",
    }


def test_kafka_records_convert_to_messages_with_partition_and_offset(spark):
    records_df = spark.sql(
        """SELECT binary(key) AS key, binary(value) AS value, `partition`, bigint(`offset`) AS `offset`,
            timestamp'2024-03-10 02:30:00.25Z' AS `timestamp`
        FROM VALUES ('k', 'é', 3, 0), (NULL, NULL, 0, 1), ('k', 'later', 3, 1)
            AS t(key, value, `partition`, `offset`)"""
    )
    messages = sorted(collect_sorted_tuples(from_kafka_records(records_df)))
    assert [row[1:3] for row in messages] == [(None, None), ("k", "é"), ("k", "later")]
    assert [row[4:] for row in messages] == [(0, 1), (3, 0), (3, 1)]
    assert {row[3] for row in messages} == {datetime(2024, 3, 10, 2, 30, 0, 250000)}


def test_kafka_records_preserve_per_key_order(frame):
    messages_df = frame(
        [make_message(seq, f"{seq:02d}", msg_key=f"k{seq % 3}") for seq in range(60)][
            ::-1
        ],
        MESSAGE_DDL,
    )
    records = (
        to_kafka_records(messages_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert len({(row.key, row.task) for row in records}) == 3
    assert [int(row.value) for row in records if row.key == "k0"] == list(
        range(0, 60, 3)
    )


def test_kafka_backlog_is_computed_from_offsets(spark):
    progress = {
        "endOffset": {"sales": {"0": 5}},
        "latestOffset": '{"sales": {"0": 8, "1": 4}}',
    }
    gauge = KafkaTopic("a:9092").gauge(spark)
    gauge.applied(5, 0, progress)
    assert gauge.backlog().n_messages == 7


def test_folder_backlog_reads_each_file_once(spark, topic):
    topic.send([make_message(1, "x"), make_message(2, "x")], [make_message(3, "x")])
    gauge = FolderTopic(str(topic.folder)).gauge(spark)
    gauge.applied(1, 2, {})
    assert gauge.backlog() == (1, NOON)
    # Corrupt the file so that a second read would fail.
    (topic.folder / "1.parquet").write_text("unreadable")
    topic.send([make_message(4, "x")])
    assert gauge.backlog().n_messages == 2


def test_folder_topic_publish_is_idempotent(spark, frame, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    messages_df = frame([make_message(1, "x")], MESSAGE_DDL)
    assert topic.read(spark).isEmpty()
    for _ in range(2):
        topic.publish(messages_df, delivery="first")
    assert collect_sorted_tuples(topic.read(spark)) == collect_sorted_tuples(
        messages_df
    )


def test_dump_round_trip(spark, frame, tmp_path):
    messages_df = frame(generate_skewed_dirty_shop()["txn_messages"], MESSAGE_DDL)
    write_dump(messages_df, str(tmp_path / "dump"))
    assert collect_sorted_tuples(
        read_dump(spark, str(tmp_path / "dump"))
    ) == collect_sorted_tuples(messages_df)


@pytest.fixture
def replay(spark, tmp_path, run, setting):
    """Return a function that replays a log in at least five micro-batches and collects each batch's seq values."""
    setting(MIN_BATCHES_SETTING, 5)

    def collect_batches(table_name, log):
        batches = []
        with replay_log(
            spark, write_shop(tmp_path / "shop", **{table_name: log}), table_name
        ) as stream:
            writer = stream.writeStream.foreachBatch(
                lambda df, _: batches.append([r.seq for r in df.collect()])
            )
            writer.option("checkpointLocation", run.progress).trigger(
                availableNow=True
            ).start().awaitTermination()
        return batches

    return collect_batches


@pytest.mark.parametrize("can_set_times", [True, False])
def test_replay_delivers_all_rows_in_ascending_seq_ranges(
    replay, monkeypatch, can_set_times
):
    if not can_set_times:
        monkeypatch.setattr(Folder, "set_modified", lambda *_: None)
    log = generate_skewed_dirty_shop()["txn_messages"]
    batches = replay("txn_messages", log)
    assert len(batches) == 5 and all(
        max(earlier) < min(later) for earlier, later in pairwise(batches)
    )
    assert sorted(sum(batches, [])) == sorted(row["seq"] for row in log)


def test_replay_splits_heavily_duplicated_record_across_batches(replay):
    log = [make_record(seq) for seq in range(200)] + [make_record(100)] * 300
    batches = replay("txn_changes", log)
    assert [seq for batch in batches for seq in sorted(batch)] == sorted(
        row["seq"] for row in log
    )
    assert max(map(len, batches)) < len(log) / 4


def test_replay_cleans_up_only_its_own_files(spark, replay):
    shared_folder = Folder(spark, session.get_shared_folder(spark))
    names_before = shared_folder.names()
    replay("txn_changes", [make_record(1)])
    assert shared_folder.names() == names_before


def test_single_row_group_table_is_repartitioned_across_cores(spark):
    repartitioned_df = read_repartitioned(
        spark, get_sample_shop_dir("sf0.1"), "txn_messages"
    )
    assert (
        repartitioned_df.rdd.getNumPartitions() > 1
        or spark.sparkContext.defaultParallelism == 1
    )
    assert (
        repartitioned_df.count()
        == read_table(spark, get_sample_shop_dir("sf0.1"), "txn_messages").count()
    )


def test_demo_sales_are_deterministic_and_within_bounds(spark):
    rows = collect_dicts(generate_demo_outbox(spark, 500, NOON))
    assert (
        rows
        == collect_dicts(generate_demo_outbox(spark, 500, NOON))
        != collect_dicts(generate_demo_outbox(spark, 500, NOON, seed=1))
    )
    assert len({row["transaction_id"] for row in rows}) == 500
    assert all(
        {row[name] for row in rows} == set(values) for name, values in CHOICES.items()
    )
    assert {row["product_quantity"] for row in rows} == set(range(1, 11))
    assert all(
        10 <= row["product_price"] == round(row["product_price"], 2) <= 1000
        for row in rows
    )


def test_work_folder_is_under_configured_shared_folder(spark, setting, tmp_path):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting(session.SHARED_FOLDER_SETTING, str(tmp_path))
    assert session.new_work_folder(spark, "ledger").startswith(f"{tmp_path}/")


def test_cluster_never_falls_back_to_local_folder(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: None)
    with pytest.raises(ValueError, match=session.SHARED_FOLDER_SETTING):
        session.get_shared_folder(spark)
