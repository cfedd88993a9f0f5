"""Published messages and indexed documents must round-trip exactly through Python's JSON parser."""

import json
import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from tests.shops import (
    generate_skewed_dirty_shop,
    make_sale,
    get_sample_shop_dir,
    write_shop,
)
from tillbook.functions.wire import SNAKE
from tillbook.jobs.publish import publish_outbox
from tillbook.plans.messages import PARSE_TRANSACTIONS_CAMEL_SQL
from tillbook.sources.tables import OUTBOX_DDL, read_table
from tillbook.sources.topics import FolderTopic


@pytest.fixture(scope="module", params=["awkward", "sample"])
def shop(request, tmp_path_factory):
    if request.param == "sample":
        return get_sample_shop_dir("sf0.001")
    return write_shop(tmp_path_factory.mktemp("shop"), **generate_skewed_dirty_shop())


def parse_strict_json(text: str) -> dict:
    return json.loads(
        text, parse_constant=lambda constant: pytest.fail(f"{constant} isn't JSON")
    )


def members(transaction: dict, wire_format=SNAKE) -> dict:
    def to_json_value(value):
        if isinstance(value, datetime):
            return value.isoformat(timespec="microseconds")
        return None if isinstance(value, float) and not math.isfinite(value) else value

    return {
        field: to_json_value(transaction[column])
        for column, field in wire_format.members.items()
    }


def test_messages_with_same_key_share_partition(frame, tmp_path):
    outbox_df = frame([make_sale(f"t{i % 30}") for i in range(90)], OUTBOX_DDL)
    topic = FolderTopic(str(tmp_path))
    assert [publish_outbox(outbox_df.repartition(3), topic) for _ in range(2)] == [
        (90, 0, None)
    ] * 2
    published_rows = pq.read_table(tmp_path).to_pylist()
    assert len({row["seq"] for row in published_rows}) == 180
    assert len({(row["msg_key"], row["partition"]) for row in published_rows}) == 30
    assert len({row["partition"] for row in published_rows}) > 1


def test_failed_delivery_is_reported(frame, tmp_path):
    (tmp_path / "file").touch()
    report = publish_outbox(
        frame([make_sale()], OUTBOX_DDL), FolderTopic(str(tmp_path / "file" / "topic"))
    )
    assert (report.n_delivered, report.n_failed) == (0, 1)
    with pytest.raises(type(report.error)):
        report.raise_if_failed()


def test_latest_message_per_key_is_independent_of_partitioning(spark, frame, tmp_path):
    rows = generate_skewed_dirty_shop()["txn_outbox"]
    latest_messages = []
    for name, outbox_df in {
        "one": frame(rows, OUTBOX_DDL),
        "many": frame(rows[::-1], OUTBOX_DDL).repartition(7),
    }.items():
        topic = FolderTopic(str(tmp_path / name))
        publish_outbox(outbox_df, topic)
        latest_messages.append(
            {
                row.msg_key: row.msg_value
                for row in topic.read(spark).orderBy("seq").collect()
            }
        )
    assert latest_messages[0] == latest_messages[1]


def document_matches(document: str | None, expected: dict) -> bool:
    try:
        actual = json.loads(document or "", parse_constant=int, parse_int=float)
    except ValueError:
        return False
    is_object_without_bools = isinstance(actual, dict) and not any(
        isinstance(value, bool) for value in actual.values()
    )
    return (
        is_object_without_bools
        and {"transaction_id": expected["transaction_id"]} | actual == expected
    )
