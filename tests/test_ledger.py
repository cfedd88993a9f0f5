"""Test the ledger job against a reference implementation that processes messages sequentially."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.shops import NOON, make_message, make_sale
from tests.streams import MicroBatchSource
from tillbook.functions.wire import CAMEL, SNAKE
from tillbook.jobs.backfill import backfill
from tillbook.jobs.redrive import redrive
from tillbook.ledger import PLAIN_TOTALS, PLAIN_TRANSACTIONS, Ledger
from tillbook.schemas import MESSAGE_DDL, OFFSET_MESSAGE_DDL
from tillbook.sinks.database import Database
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.topics import FolderTopic
from tillbook.streaming.runtime import catch_up

_rng = random.Random(4)
SALES = [
    make_sale(
        f"t{_rng.randrange(20)}",
        _rng.randrange(1, 5000) / 100 * 3,
        product_category=_rng.choice(["toys", "toys ", "books"]),
        transaction_date=datetime(2023, 12, 29) + timedelta(hours=_rng.randrange(200)),
    )
    for _ in range(60)
]
MESSAGES = [make_message(10 * i, sale) for i, sale in enumerate(SALES)]
BATCHES = [
    MESSAGES[:20],
    [*MESSAGES[20:40], make_message(255, "not JSON")][::-1],
    MESSAGES[40:],
]
REJECTS = [(255, "not JSON", "malformed")]


def compute_expected_tables(sales: list[dict]) -> list[list[tuple]]:
    """Return the expected rows of the transactions table and the three totals tables."""
    latest_by_id = {}
    totals = [Counter(), Counter(), Counter()]
    for sale in sales:
        for sign, version in (
            (-1, latest_by_id.get(sale["transaction_id"])),
            (1, sale),
        ):
            if version:
                day = version["transaction_date"].date()
                for table, group_key in zip(
                    totals,
                    [(day, version["product_category"]), (day,), (day.year, day.month)],
                ):
                    table[group_key] += sign * version["total_amount"]
        latest_by_id[sale["transaction_id"]] = sale
    transactions = [tuple(version.values()) for version in latest_by_id.values()]
    return [
        transactions,
        *(
            [(*group_key, total) for group_key, total in table.items()]
            for table in totals
        ),
    ]


def assert_ledger_matches(target: Ledger | Database, sales: list[dict]) -> None:
    if isinstance(target, Ledger):
        tables = [target.transactions(), *target.all_totals().values()]
    else:
        tables = [
            target.read(table) for table in (PLAIN_TRANSACTIONS, *PLAIN_TOTALS.values())
        ]
    for table, expected in zip(tables, compute_expected_tables(sales), strict=True):
        assert_same_rows(collect_sorted_tuples(table), expected)


@pytest.fixture
def opened(warehouse):
    """Return a factory that reopens the ledger, simulating a process restart."""
    return lambda: Ledger(Warehouse(warehouse.spark, warehouse.path))


def test_redrive_preserves_original_message_order(frame, opened):
    mixed_format_messages = [
        make_message(10 * i, SALES[i], SNAKE) if i % 3 else MESSAGES[i]
        for i in range(60)
    ]
    backfill(
        frame([*mixed_format_messages, make_message(255, "not JSON")], MESSAGE_DDL),
        opened(),
    )
    assert {row.outcome for row in redrive(opened()).collect()} == {
        "inserted",
        "updated",
        "superseded",
    }
    assert_ledger_matches(opened(), SALES)
    assert collect_sorted_tuples(opened().quarantine()) == REJECTS

    version = opened().warehouse.version
    assert redrive(opened()).isEmpty() and opened().warehouse.version == version


def make_message_at_offset(
    partition: int, offset: int, minute: int, payload, wire_format=CAMEL
) -> dict:
    arrived_at = NOON + timedelta(minutes=minute)
    return make_message(
        0,
        payload,
        wire_format,
        msg_partition=partition,
        msg_offset=offset,
        arrived_at=arrived_at,
    )


@pytest.fixture
def partitioned(spark, tmp_path):
    """Return a topic whose corrections have a lower offset, a regressed timestamp, or are read before the original."""
    source = MicroBatchSource(spark, tmp_path / "partitioned", OFFSET_MESSAGE_DDL)
    malformed_message = make_message_at_offset(0, 901, 30, "not JSON")
    first_batch = [
        make_message_at_offset(0, 900, 0, make_sale("a", 100.0)),
        make_message_at_offset(1, 3, 20, make_sale("b", 100.0)),
        make_message_at_offset(1, 4, 21, make_sale("c", 0.5)),
    ]
    source.send(
        [*first_batch, malformed_message],
        [
            malformed_message,
            make_message_at_offset(1, 5, 22, make_sale("a", 7.0)),
            make_message_at_offset(0, 902, 1, make_sale("b", 20.0)),
        ],
        [
            make_message_at_offset(2, 10**12, 2, make_sale("c", 100.0)),
            make_message_at_offset(2, 10**12 + 1, 3, make_sale("a", 100.0), SNAKE),
        ],
    )
    return FolderTopic(
        str(source.folder), options={"maxFilesPerTrigger": "1"}, has_offsets=True
    )
