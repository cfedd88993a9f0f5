from dataclasses import replace
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, collect_sorted_tuples
from tillbook.sinks.warehouse import (
    MAX_SMALL_PARTS,
    SMALL_PART_SETTING,
    ConcurrentWriteError,
    Table,
    Warehouse,
)

STOCK = Table("stock", "item string, n bigint", key=("item",))
LOG = Table("log", STOCK.ddl)


@pytest.fixture
def rows(frame):
    return lambda **counts: frame(list(counts.items()), STOCK.ddl)


def content(warehouse, table=STOCK) -> dict:
    """Reopen the warehouse and return the table's latest snapshot as a dict, asserting that keys are unique."""
    records = collect_sorted_tuples(
        Warehouse(warehouse.spark, warehouse.path).read(table)
    )
    assert len(records) == len(dict(records))
    return dict(records)


def test_upsert_replaces_rows_by_key(warehouse, rows):
    warehouse.commit(STOCK.upsert(rows(a=1, b=2, c=3)))
    warehouse.commit(STOCK.upsert(rows(b=None, d=4)))
    warehouse.commit(STOCK.upsert(rows(d=5)))
    assert content(warehouse) == {"a": 1, "b": None, "c": 3, "d": 5}


@pytest.mark.parametrize(("n_untouched", "n_scans"), [(1, 1), (5000, 3)])
def test_projected_read_scans_once_unless_oldest_part_dominates(
    warehouse, frame, n_untouched, n_scans
):
    table = Table("shelves", f"{STOCK.ddl}, remark string", key=("item",))
    assert collect_sorted_tuples(warehouse.read(table, ["item", "n"])) == []
    untouched = {f"i{i}": 1 for i in range(n_untouched)}
    for counts in (
        {"a": 1, "b": 2, **untouched},
        {"b": None, "": 3},
        {},
        {"": 4, "a": 5},
    ):
        warehouse.commit(
            table.upsert(
                frame([(item, n, "dusty") for item, n in counts.items()], table.ddl)
            )
        )

    result_df = warehouse.read(table, ["item", "n"])
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == n_scans and "remark" not in plan
    assert_same_rows(
        collect_sorted_tuples(result_df),
        list({"a": 5, "b": None, "": 4, **untouched}.items()),
    )


def test_create_preserves_existing_rows(warehouse, rows):
    warehouse.create(STOCK)
    assert content(warehouse) == {}
    warehouse.commit(STOCK.upsert(rows(a=1)))
    warehouse.create(STOCK, LOG)
    assert content(warehouse) == {"a": 1}


def test_create_rejects_conflicting_table_definition(warehouse):
    warehouse.create(STOCK)
    with pytest.raises(ValueError, match="another kind of job"):
        warehouse.create(replace(STOCK, newest_by="n"))


def test_multi_table_commit_is_atomic(warehouse, rows):
    warehouse.commit(STOCK.upsert(rows(a=1)), marks={"batch": 1})
    failing_df = rows(a=1).selectExpr("item", "bigint(raise_error('disk full')) AS n")
    with pytest.raises(Exception, match="disk full"):
        warehouse.commit(
            STOCK.upsert(rows(a=2)), LOG.append(failing_df), marks={"batch": 2}
        )
    assert (content(warehouse), Warehouse(warehouse.spark, warehouse.path).marks) == (
        {"a": 1},
        {"batch": 1},
    )


def test_reads_have_snapshot_isolation(warehouse, rows):
    snapshot_df = warehouse.save(STOCK, rows(a=1))
    warehouse.save(STOCK, rows(b=2))
    assert collect_sorted_tuples(snapshot_df) == [("a", 1)]


def test_concurrent_write_is_rejected(warehouse, rows):
    Warehouse(warehouse.spark, warehouse.path).commit(STOCK.upsert(rows(a=1)))
    with pytest.raises(ConcurrentWriteError):
        warehouse.commit(STOCK.upsert(rows(a=2)))
    assert content(warehouse) == {"a": 1}


def test_upsert_with_newest_by_keeps_highest_value(warehouse, rows):
    table = replace(STOCK, newest_by="n")
    warehouse.commit(table.upsert(rows(a=5, b=1)))
    warehouse.commit(table.upsert(rows(a=3, b=2)))
    assert content(warehouse, table) == {"a": 5, "b": 2}


def test_repeated_upserts_compact_small_parts_and_support_lookup(
    spark, tmp_path, rows, setting
):
    setting(SMALL_PART_SETTING, 10_000)
    warehouse = Warehouse(spark, str(tmp_path), retention_seconds=0)
    table = replace(STOCK, live="n > 0")
    expected = {f"i{i}": 1 for i in range(5000)}
    warehouse.commit(table.upsert(rows(**expected)))
    (large_part,) = warehouse.parts(table)
    for step in range(2 * MAX_SMALL_PARTS):
        changes = {f"i{step}": 0, f"i{step + 1}": step + 2, f"new{step}": 1}
        warehouse.commit(table.upsert(rows(**changes)))
        expected |= changes

    assert content(warehouse, table) == {item: n for item, n in expected.items() if n}
    assert (
        len(warehouse.parts(table)[1:]) <= MAX_SMALL_PARTS
        and warehouse.parts(table)[0] == large_part
    )
    assert collect_sorted_tuples(
        warehouse.lookup(table, rows(i0=0, i16=0, i99=0), 3)
    ) == [("i16", 17), ("i99", 1)]
    assert warehouse.unused() == []

    warehouse.compact()
    assert len(warehouse.parts(table)) == 1
    assert content(warehouse, table) == {item: n for item, n in expected.items() if n}


def test_cleanup_removes_only_files_from_current_run(spark, tmp_path, rows):
    Warehouse(spark, str(tmp_path)).save(STOCK, rows(a=1))
    (tmp_path / "stock" / "notes.txt").write_text("kept")
    existing_paths = set(tmp_path.rglob("*"))
    warehouse = Warehouse(spark, str(tmp_path), retention_seconds=0)
    warehouse.save(STOCK, rows(a=2))
    current_run_part = Path(warehouse.path, warehouse.parts(STOCK)[0].folder)
    warehouse.save(STOCK, rows(a=3))
    assert existing_paths <= set(tmp_path.rglob("*")) and not current_run_part.exists()
