from datetime import timedelta

import pytest

from tests.comparing import collect_sorted_tuples
from tests.shops import NOON, make_sale
from tillbook.analytics.audits import match_refunds
from tillbook.schemas import TRANSACTION_DDL


@pytest.fixture
def refunds(frame):
    """Return a function mapping one customer's daily quantities to each refund's status and unmatched units."""

    def get_refund_results(*quantities, **overrides):
        rows = [
            make_sale(
                f"t{day}",
                product_quantity=quantity,
                transaction_date=NOON + timedelta(days=day),
            )
            | overrides
            for day, quantity in enumerate(quantities)
        ]
        refunds_df = match_refunds(frame(rows, TRANSACTION_DDL)).select(
            "transaction_id", "status", "unmatched_units"
        )
        return [row[1:] for row in collect_sorted_tuples(refunds_df)]

    return get_refund_results


def test_purchased_units_can_only_be_refunded_once(refunds):
    assert refunds(1, -1, -1, -1) == [
        ("matched", 0),
        ("excessive", 1),
        ("excessive", 1),
    ]


def test_purchases_accumulate_and_unmatched_refund_does_not_affect_later_refunds(
    refunds,
):
    assert refunds(-4, 1, 2, -3, 2, -5) == [
        ("no_purchase", 4),
        ("matched", 0),
        ("excessive", 3),
    ]


def test_guest_refunds_are_not_matched_to_guest_purchases(refunds):
    assert refunds(1, -1, customer_id="guest") == [("guest", 1)]


@pytest.mark.parametrize("column", ["customer_id", "product_id", "transaction_date"])
def test_refund_with_null_key_or_date_is_reported_as_incomplete(refunds, column):
    assert refunds(2, -2, **{column: None}) == [("incomplete", 2)]
