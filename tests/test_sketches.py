"""Compare sketch estimates with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tests.comparing import run_sql, collect_sorted_tuples
from tests.shops import generate_skewed_dirty_shop, get_sample_shop_dir, write_shop
from tillbook.analytics.sketches import (
    estimate_buyers_between,
    build_daily_buyer_sketches,
)
from tillbook.plans import estimates, live
from tillbook.sources.tables import read_table

_PURCHASES = "(SELECT transaction_date::DATE AS day, customer_id FROM stored_transactions) WHERE COLUMNS(*) IS NOT NULL"


@pytest.fixture(scope="module", params=["awkward", "sample"])
def shop(request, tmp_path_factory):
    if request.param == "sample":
        return get_sample_shop_dir("sf0.1")
    return write_shop(tmp_path_factory.mktemp("shop"), **generate_skewed_dirty_shop())


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that the distinct counts in the last column match to within 5 percent or 2, whichever is larger."""
    estimated, exact = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_buyers_per_day_month_and_overall(spark, shop):
    periods = {
        "day": "day",
        "month": "date_trunc('month', day)::DATE",
        "all": "min(day)",
    }
    exact_sql = " UNION ALL ".join(
        f"SELECT '{level}', {start}, count(*), count(DISTINCT customer_id) FROM {_PURCHASES} GROUP BY ALL"
        for level, start in periods.items()
    )
    assert_close_counts(
        collect_sorted_tuples(estimates.approx_distinct_customers(spark, shop)),
        collect_sorted_tuples(run_sql(exact_sql, shop)),
    )


def test_daily_sketches_merge_over_date_range(spark, shop):
    start, end = date(2024, 2, 7), date(2024, 10, 1)
    sketches_df = build_daily_buyer_sketches(
        read_table(spark, shop, "stored_transactions")
    )
    exact_sql = f"SELECT count(*), count(DISTINCT customer_id) FROM {_PURCHASES} AND day BETWEEN '{start}' AND '{end}'"
    assert_close_counts(
        collect_sorted_tuples(estimate_buyers_between(sketches_df, start, end)),
        collect_sorted_tuples(run_sql(exact_sql, shop)),
    )


def test_streaming_buyers_per_day_and_category(spark, shop):
    exact_sql = """SELECT transaction_date::DATE, product_category, count(DISTINCT customer_id) FROM txn_changes
        WHERE customer_id IS NOT NULL AND product_category IS NOT NULL GROUP BY ALL"""
    assert_close_counts(
        collect_sorted_tuples(live.stream_approx_daily_buyers(spark, shop)),
        collect_sorted_tuples(run_sql(exact_sql, shop)),
    )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, shop):
    exact_sql = """SELECT product_category, currency, list(total_amount ORDER BY total_amount) FROM stored_transactions
        WHERE isfinite(total_amount) GROUP BY ALL"""
    groups = {
        (category, currency): amounts
        for category, currency, amounts in collect_sorted_tuples(
            run_sql(exact_sql, shop)
        )
    }
    for category, currency, n, *quantiles in collect_sorted_tuples(
        estimates.approx_amount_quantiles(spark, shop)
    ):
        amounts, tolerance = groups.pop((category, currency)), 0.005 * n + 1
        assert n == len(amounts) and quantiles == sorted(quantiles)
        for q, amount in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * n <= max_rank + tolerance
            )
    assert not groups


def test_finds_all_hot_keys_with_counts_within_tolerance(spark, shop):
    ((n,),) = collect_sorted_tuples(run_sql("SELECT count(*) FROM txn_changes", shop))
    unpivot_sql = "UNPIVOT (SELECT transaction_id, customer_id, product_id FROM txn_changes) ON COLUMNS(*)"
    exact = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            run_sql(f"SELECT *, count(*) FROM ({unpivot_sql}) GROUP BY ALL", shop)
        )
    }
    estimated = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(estimates.approx_hot_keys(spark, shop))
    }
    assert {key for key in exact if exact[key] >= 0.005 * n} <= estimated.keys()
    assert all(
        exact[key] >= 0.003 * n and abs(count - exact[key]) <= 0.001 * n
        for key, count in estimated.items()
    )
