"""Test upserts against embedded Derby. PostgreSQL needs a server, so only its generated SQL is checked."""

import pytest
from pyspark.errors import PySparkException

from tests.comparing import collect_sorted_tuples
from tests.shops import DST_OVERLAP_TIME, DST_GAP_TIME, make_sale
from tillbook.ledger import PLAIN_TOTALS, PLAIN_TRANSACTIONS
from tillbook.operators.totals import MONTH
from tillbook.schemas import TRANSACTION_DDL
from tillbook.sinks.database import (
    SETTINGS_PREFIX,
    Database,
    DatabaseSettings,
    PostgreSQL,
)
from tillbook.sinks.warehouse import Table

STOCK = Table("stock", "item string, n bigint", key=("item",))


@pytest.fixture
def database(spark):
    return Database(
        spark,
        DatabaseSettings(
            DatabaseSettings.from_session(spark).url, first_retry_seconds=0
        ),
    )


def test_round_trip_preserves_values_and_key_case_and_whitespace(database, frame):
    sales = [
        make_sale(
            "t",
            59.970000000000006,
            transaction_date=DST_GAP_TIME,
            product_name="🌿" * 255,
        ),
        make_sale(
            "t ", 1e300, transaction_date=DST_OVERLAP_TIME, product_name="o'clock\n "
        ),
        make_sale("T", 5e-324, product_name=""),
        {"transaction_id": ""},
    ]
    df = frame(sales, TRANSACTION_DDL)
    database.create(PLAIN_TRANSACTIONS)
    database.upsert({PLAIN_TRANSACTIONS: df})
    assert collect_sorted_tuples(
        database.read(PLAIN_TRANSACTIONS)
    ) == collect_sorted_tuples(df)


def test_upsert_replaces_by_key_and_is_idempotent(database, frame):
    database.create(STOCK)
    database.upsert({STOCK: frame([("a", 1), ("a ", 2)], STOCK.ddl)})
    for _ in range(2):
        database.create(STOCK)
        database.upsert({STOCK: frame([("a", None), ("b", 3)], STOCK.ddl)})
    assert dict(collect_sorted_tuples(database.read(STOCK))) == {
        "a": None,
        "a ": 2,
        "b": 3,
    }


def test_large_table_is_read_in_multiple_partitions(database, spark):
    df = spark.range(25_000).selectExpr(
        "concat(id % 7, chr(39), id) AS item", "id AS n"
    )
    database.create(STOCK)
    database.upsert({STOCK: df})
    assert database.read(STOCK).rdd.getNumPartitions() > 1
    assert collect_sorted_tuples(database.read(STOCK)) == collect_sorted_tuples(df)


@pytest.mark.parametrize("n_failures", [5, 6])
def test_failed_write_is_retried_up_to_five_times(
    database, frame, monkeypatch, n_failures
):
    failures = list(range(n_failures))
    original_write = database.write_once

    def flaky_write(changes):
        if failures:
            raise PySparkException(f"connection reset {failures.pop()}")
        original_write(changes)

    monkeypatch.setattr(database, "write_once", flaky_write)
    database.create(STOCK)
    changes = {STOCK: frame([("a", 1)], STOCK.ddl)}
    if n_failures > 5:
        with pytest.raises(PySparkException, match="connection reset 0"):
            database.upsert(changes)
    else:
        database.upsert(changes)
    assert database.has_rows(STOCK) == (n_failures <= 5)


def test_multi_table_write_is_atomic(database, frame):
    missing_table = Table("absent", STOCK.ddl, STOCK.key)
    df = frame([("a", 1)], STOCK.ddl)
    database.create(STOCK)
    with pytest.raises(Exception, match="ABSENT"):
        database.write_once({STOCK: df, missing_table: df})
    assert not database.has_rows(STOCK)


def test_url_and_credentials_are_read_from_session_config(spark, setting):
    # Dummy credentials for this test.
    connection_config = {
        "url": "jdbc:postgresql://db/shop",
        "user": "clerk",
        "password": "not-a-secret",
    }
    for name, value in connection_config.items():
        setting(f"{SETTINGS_PREFIX}.{name}", value)
    settings = DatabaseSettings.from_session(spark)
    assert settings == DatabaseSettings(**connection_config) and connection_config[
        "password"
    ] not in repr(settings)


def test_postgresql_statements(spark):
    table = PLAIN_TOTALS[MONTH]
    assert PostgreSQL().create(table) == (
        'CREATE TABLE sales_per_month ("year" INTEGER NOT NULL, "month" INTEGER NOT NULL,'
        ' "total_sales" DOUBLE PRECISION, PRIMARY KEY ("year", "month"))'
    )
    assert PostgreSQL().merge(table, "staged") == [
        'INSERT INTO sales_per_month ("year", "month", "total_sales") SELECT "year", "month", "total_sales"'
        ' FROM staged ON CONFLICT ("year", "month") DO UPDATE SET "total_sales" = EXCLUDED."total_sales"'
    ]
