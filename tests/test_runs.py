"""Run every catalog query on sample, skewed dirty and empty data, checking it against its reference SQL, if any."""

import re

import pytest

from tests.comparing import assert_matches_sql
from tests.shops import generate_skewed_dirty_shop, get_sample_shop_dir, write_shop
from tillbook.operators.skew import BROADCAST_BYTES_SETTING
from tillbook.operators.versions import filter_valid_changes, version_history
from tillbook.plans.catalog import QUERIES
from tillbook.sources.tables import read_table


def _get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_run_result(spark, folder, name, shop):
    if shop == "awkward":
        data_dir = write_shop(folder, **generate_skewed_dirty_shop())
        # Disable broadcast joins to simulate a large shop, where neither side of a join is small.
        spark.conf.set(BROADCAST_BYTES_SETTING, "-1")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    else:
        data_dir = (
            write_shop(folder) if shop == "empty" else get_sample_shop_dir("sf0.001")
        )
    query_fn, sql = QUERIES[name]
    result_df = query_fn(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", _get_executed_plan(result_df)
    )
    if sql:
        assert_matches_sql(result_df, sql, data_dir)
    else:
        assert (result_df.toArrow().num_rows == 0) == (shop == "empty")


@pytest.mark.parametrize("shop", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_result(all_cases_at_once, name, shop):
    all_cases_at_once(_assert_run_result)


def test_totals_use_predicate_pushdown_and_column_pruning(spark):
    plan = _get_executed_plan(
        QUERIES["sales_per_category"].function(spark, get_sample_shop_dir("sf0.001"))
    )
    assert (
        "PushedFilters: [IsNotNull(transaction_id)" in plan
        and "product_name" not in plan
    )


def test_rankings_apply_window_group_limit_before_shuffle(spark):
    plan = _get_executed_plan(
        QUERIES["top_products_per_category"].function(
            spark, get_sample_shop_dir("sf0.001")
        )
    )
    assert re.search("WindowGroupLimit .* 5, Partial", plan)


def test_hot_key_sketches_are_merged_in_two_stages(spark):
    plan = _get_executed_plan(
        QUERIES["approx_hot_keys"].function(spark, get_sample_shop_dir("sf0.001"))
    )
    assert re.search(
        r"partial_approx_top_k_combine.*partitioning\(salt.*partial_approx_top_k_acc",
        plan,
        re.DOTALL,
    )


def test_chained_windows_over_hot_key_scan_input_at_most_twice(spark, tmp_path):
    data_dir = write_shop(tmp_path, **generate_skewed_dirty_shop())
    history_df = version_history(
        filter_valid_changes(read_table(spark, data_dir, "txn_changes"))
    )
    for plan in _get_executed_plan(history_df), _get_executed_plan(
        QUERIES["purchase_sessions"].function(spark, data_dir)
    ):
        assert "_carried" in plan and plan.count("Scan ") <= 2


def test_every_query_has_a_docstring():
    assert all(query.function.__doc__ for query in QUERIES.values())
