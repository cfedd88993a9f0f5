import math
from datetime import datetime, timedelta

import pytest

from tests.comparing import collect_sorted_tuples
from tests.shops import DST_GAP_TIME
from tillbook.functions.clock import day_of, month_of, seconds_between, window_start
from tillbook.functions.money import (
    balance_amount,
    sales_amount,
    sum_balances,
    to_balance,
    to_reversal,
)
from tillbook.functions.text import words


def test_sales_amount_is_zero_for_null_and_non_finite_totals(frame):
    totals_df = frame(
        [(value,) for value in (None, math.nan, math.inf, -math.inf, -2.5)],
        "total_amount double",
    )
    assert (
        sorted(collect_sorted_tuples(totals_df.select(sales_amount())))
        == [(-2.5,)] + [(0.0,)] * 4
    )


@pytest.mark.parametrize(
    "taken_back", [[0.1, 0.2, 59.970000000000006], [1e14, 0.07], [1e300], [math.nan]]
)
def test_reversals_cancel_amounts_exactly(frame, taken_back):
    added_df = frame([(amount,) for amount in [*taken_back, 0.01]], "amount double")
    reversed_df = frame([(amount,) for amount in taken_back], "amount double")
    entries_df = added_df.select(to_balance("amount").alias("balance")).union(
        reversed_df.select(to_reversal("amount"))
    )
    assert collect_sorted_tuples(
        entries_df.agg(sum_balances().alias("balance")).select(balance_amount())
    ) == [(0.01,)]


def test_wall_clock_arithmetic_ignores_daylight_saving(frame):
    timestamps_df = frame(
        [(DST_GAP_TIME, DST_GAP_TIME + timedelta(hours=1, seconds=0.5))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    result_df = timestamps_df.select(
        day_of("a"), month_of("a"), window_start("a", 60), seconds_between("b", "a")
    )
    day = DST_GAP_TIME.date()
    assert collect_sorted_tuples(result_df) == [
        (day, day.replace(day=1), datetime(2024, 3, 10, 2), -3600.5)
    ]


def test_window_start_is_aligned_before_epoch(frame):
    timestamps_df = frame([(datetime(1969, 12, 31, 23, 59, 59),)], "a timestamp_ntz")
    assert collect_sorted_tuples(timestamps_df.select(window_start("a", 15))) == [
        (datetime(1969, 12, 31, 23, 45),)
    ]


def test_words_extracts_alphanumeric_tokens(frame):
    text_df = frame(
        [("CAFÉ-mini 2x_小型 café🌿", None, "Oak")], "a string, b string, c string"
    )
    assert collect_sorted_tuples(text_df.select(words("a", "b", "c"))) == [
        (["café", "mini", "2x", "小型", "oak"],)
    ]
