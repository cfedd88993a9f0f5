"""Test that batch merges and repairs are idempotent."""

import math

import pytest

from tests.comparing import collect_sorted_tuples
from tests.shops import (
    NOON,
    generate_skewed_dirty_shop,
    make_message,
    make_record,
    make_sale,
    write_shop,
)
from tillbook.functions.wire import SNAKE
from tillbook.jobs import merges
from tillbook.jobs.mixed_ingest import MERGED_TOPICS, TOPIC_QUARANTINE, ingest_topics
from tillbook.jobs.repair import check_totals, repair_totals
from tillbook.ledger import Ledger
from tillbook.operators.compaction import compact_messages
from tillbook.operators.totals import CATEGORY
from tillbook.schemas import MESSAGE_DDL, TRANSACTION_DDL
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.tables import TABLE_SCHEMAS, read_stored_totals, read_table

DAY = NOON.date()


@pytest.fixture
def stored(frame):
    return frame([make_sale("a", 4.0), make_sale("b", 6.0)], TRANSACTION_DDL)


@pytest.fixture
def totals(frame):
    return frame(
        [(DAY, "kitchenware", 50.0), (DAY, "books", math.inf)],
        TABLE_SCHEMAS["stored_category_totals"],
    )


@pytest.fixture
def batch(frame):
    recategorized = make_record(2, "a", 1.0, product_category="toys")
    return frame(
        [
            make_record(1, "a", 99.0),
            recategorized,
            recategorized,
            make_record(3, "c", 2.0),
            make_record(4, "b", product_category=None),
        ]
    )


def test_upsert_is_idempotent_for_merged_and_rejected_records(warehouse, stored, batch):
    for _ in range(2):
        merges.initialize_target(warehouse, merges.MERGED_TRANSACTIONS, stored)
        merges.upsert_records(batch, warehouse)
        amounts_df = warehouse.read(merges.MERGED_TRANSACTIONS).select(
            "transaction_id", "total_amount"
        )
        rejected_df = warehouse.read(merges.REJECTED_RECORDS).select(
            "seq", "column_name", "violation"
        )
        assert collect_sorted_tuples(amounts_df) == [("a", 1.0), ("b", 6.0), ("c", 2.0)]
        assert collect_sorted_tuples(rejected_df) == [
            (4, "product_category", "null_key")
        ]


def test_add_net_sales_skips_duplicate_batch(spark, warehouse, stored, totals, batch):
    merges.initialize_target(warehouse, merges.INCREMENTAL_TOTALS, totals)
    assert merges.add_net_sales(batch, stored, warehouse)
    reopened = Warehouse(spark, warehouse.path)
    assert not merges.add_net_sales(batch.distinct().repartition(3), stored, reopened)
    result_df = reopened.read(merges.INCREMENTAL_TOTALS).select(
        "category", "net_change", "total_sales"
    )
    assert collect_sorted_tuples(result_df) == [
        ("books", 0.0, math.inf),
        ("kitchenware", -2.0, 48.0),
        ("toys", 1.0, 1.0),
    ]


def test_refresh_touched_totals_is_idempotent(warehouse, stored, totals, batch):
    merges.initialize_target(warehouse, merges.REFRESHED_TOTALS, totals)
    for _ in range(2):
        merges.refresh_touched_totals(batch, stored, warehouse)
        result_df = warehouse.read(merges.REFRESHED_TOTALS).select(
            "category", "total_sales"
        )
        assert collect_sorted_tuples(result_df) == [
            ("books", math.inf),
            ("kitchenware", 8.0),
            ("toys", 1.0),
        ]


@pytest.mark.parametrize(
    "merge, table",
    [
        (merges.add_net_sales, merges.INCREMENTAL_TOTALS),
        (merges.refresh_touched_totals, merges.REFRESHED_TOTALS),
    ],
)
def test_merge_applies_corrections_across_batches(
    frame, warehouse, stored, merge, table
):
    initial_totals_df = frame(
        [(DAY, "kitchenware", 10.0)], TABLE_SCHEMAS["stored_category_totals"]
    )
    merges.initialize_target(warehouse, table, initial_totals_df)
    new_sale = make_record(9, "c", 10.0)
    new_sale_correction = make_record(1, "c", 6.0)
    stored_sale_correction = make_record(2, "a", 3.0)
    for change, expected_total in [
        (new_sale, 20.0),
        (new_sale_correction, 16.0),
        (stored_sale_correction, 15.0),
        (new_sale, 15.0),
    ]:
        reopened = Warehouse(warehouse.spark, warehouse.path)
        merge(frame([change]), stored, reopened)
        assert collect_sorted_tuples(reopened.read(table).select("total_sales")) == [
            (expected_total,)
        ]


@pytest.mark.parametrize("n_stored", [1, 40])
def test_unchanged_rows_from_earlier_upsert_are_marked_kept(frame, warehouse, n_stored):
    stored_df = frame([make_sale(f"s{i}") for i in range(n_stored)], TRANSACTION_DDL)
    merges.initialize_target(warehouse, merges.MERGED_TRANSACTIONS, stored_df)
    merges.upsert_records(frame([make_record(1, "a"), make_record(2, "b")]), warehouse)
    merges.upsert_records(frame([make_record(3, "b"), make_record(4, "c")]), warehouse)
    actions = collect_sorted_tuples(
        warehouse.read(merges.MERGED_TRANSACTIONS).select("transaction_id", "action")
    )
    assert actions[:4] == [
        ("a", "kept"),
        ("b", "updated"),
        ("c", "inserted"),
        ("s0", "kept"),
    ]
    assert len(actions) == n_stored + 3


def test_ledger_merge_is_idempotent_and_latest_batch_takes_precedence(
    frame, warehouse, batch
):
    ledger = Ledger(warehouse)
    later_batch_df = frame([make_record(0, "a", 7.0)])
    assert [
        merges.merge_into_ledger(batch_df, ledger)
        for batch_df in (batch, later_batch_df, batch)
    ] == [True, True, False]
    assert collect_sorted_tuples(ledger.totals(CATEGORY)) == [
        (DAY, "kitchenware", 9.0),
        (DAY, "toys", 0.0),
    ]
    assert collect_sorted_tuples(
        warehouse.read(merges.REJECTED_RECORDS).select("seq")
    ) == [(4,)]


def test_repaired_totals_pass_reconciliation(spark, warehouse, tmp_path):
    shop_dir = write_shop(tmp_path / "shop", **generate_skewed_dirty_shop())
    transactions_df = read_table(spark, shop_dir, "stored_transactions")
    statuses_before = [
        row.status
        for row in repair_totals(
            transactions_df, read_stored_totals(spark, shop_dir), warehouse
        ).collect()
    ]
    statuses_after = [
        row.status
        for row in check_totals(
            transactions_df, Ledger(warehouse).all_totals()
        ).collect()
    ]
    assert set(statuses_before) == {"ok", "missing", "poisoned", "orphaned", "drifted"}
    assert statuses_after == ["ok"] * len(statuses_before)


def test_mixed_ingest_prefers_first_topic_on_tie_and_quarantines_by_topic(
    frame, warehouse
):
    topics = {
        "camel": frame(
            [make_message(1, make_sale("a", 1.0), SNAKE), make_message(2, "{}")],
            MESSAGE_DDL,
        ),
        "snake": frame(
            [make_message(9, make_sale("a", 2.0)), make_message(2, None)], MESSAGE_DDL
        ),
    }
    ingest_topics(topics, warehouse)
    assert collect_sorted_tuples(
        warehouse.read(MERGED_TOPICS).select("topic", "n_messages", "total_amount")
    ) == [("camel", 2, 1.0)]
    assert collect_sorted_tuples(warehouse.read(TOPIC_QUARANTINE)) == [
        ("camel", 2, "{}", "missing_key"),
        ("snake", 2, None, "malformed"),
    ]


def test_compaction_is_idempotent(frame):
    compacted_df = compact_messages(
        frame(generate_skewed_dirty_shop()["txn_messages"], MESSAGE_DDL)
    ).drop("n_replaced")
    assert collect_sorted_tuples(
        compact_messages(compacted_df)
    ) == collect_sorted_tuples(compacted_df.selectExpr("*", "0 AS n_replaced"))
