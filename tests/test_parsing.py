"""Tests for message validation and type conversion. The invalid messages are synthetic."""

import json
from datetime import datetime

import pytest

from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.shops import DST_GAP_TIME, make_message, make_sale, to_json
from tillbook.functions.wire import CAMEL, SNAKE
from tillbook.operators.parsing import explode_json_members, parse_messages
from tillbook.schemas import MESSAGE_DDL, TRANSACTION_COLUMNS

VALID_MESSAGE = to_json(make_sale())


def message_with_fields(**overrides: str | None) -> str:
    """Return the valid message with the given fields set to raw JSON text, or omitted if None."""
    fields = {
        name: json.dumps(value) for name, value in json.loads(VALID_MESSAGE).items()
    } | overrides
    return (
        "{"
        + ", ".join(
            f'"{name}": {text}' for name, text in fields.items() if text is not None
        )
        + "}"
    )


def message_with_date(text: str) -> str:
    return message_with_fields(transactionDate=json.dumps(text))


ACCEPTED = {
    "plain": (VALID_MESSAGE, {}),
    "spaced": (f"\n {json.dumps(json.loads(VALID_MESSAGE), indent=2)}\t\r\n", {}),
    "reordered": (json.dumps(json.loads(VALID_MESSAGE), sort_keys=True), {}),
    "extra members": (message_with_fields(x='{"totalAmount": [1]}', ProductId="7"), {}),
    "repeated member": (
        VALID_MESSAGE[:-1] + ', "currency": "GBP"}',
        {"currency": "GBP"},
    ),
    "no total": (message_with_fields(totalAmount=None), {"total_amount": 0.0}),
    "quoted numbers": (
        message_with_fields(
            productPrice='" 12.5 "', productQuantity='" -3"', totalAmount='"1e2"'
        ),
        {"product_price": 12.5, "product_quantity": -3, "total_amount": 100.0},
    ),
    "unrounded total": (
        message_with_fields(totalAmount="59.970000000000006"),
        {"total_amount": 59.970000000000006},
    ),
    "huge total": (message_with_fields(totalAmount="1e300"), {"total_amount": 1e300}),
    "fractional quantity": (
        message_with_fields(productQuantity="-2.7"),
        {"product_quantity": -2},
    ),
    "quantity with exponent": (
        message_with_fields(productQuantity="1.5e2"),
        {"product_quantity": 150},
    ),
    "largest quantity": (
        message_with_fields(productQuantity="2147483647.9"),
        {"product_quantity": 2**31 - 1},
    ),
    "null brand": (message_with_fields(productBrand="null"), {"product_brand": None}),
    "empty id": (message_with_fields(transactionId='""'), {"transaction_id": ""}),
    "escapes": (
        message_with_fields(productName=r'"é\n\"\\ "'),
        {"product_name": 'é\n"\\ '},
    ),
    "255 code points": (
        message_with_fields(productName=json.dumps("🌿" * 255)),
        {"product_name": "🌿" * 255},
    ),
    "date only": (
        message_with_date("2024-02-29"),
        {"transaction_date": datetime(2024, 2, 29)},
    ),
    "no seconds": (
        message_with_date("2024-01-02 03:04"),
        {"transaction_date": datetime(2024, 1, 2, 3, 4)},
    ),
    "offset": (
        message_with_date("2024-01-02T23:04:05-0930"),
        {"transaction_date": datetime(2024, 1, 2, 23, 4, 5)},
    ),
    "nanoseconds": (
        message_with_date("2024-01-02T03:04:05.999999999Z"),
        {"transaction_date": datetime(2024, 1, 2, 3, 4, 5, 999999)},
    ),
    "skipped hour": (
        message_with_date(DST_GAP_TIME.isoformat()),
        {"transaction_date": DST_GAP_TIME},
    ),
}

REJECTED = {
    "malformed": [
        *(
            None,
            "",
            " ",
            "nope",
            VALID_MESSAGE[:-1],
            VALID_MESSAGE[:-1] + ",}",
            VALID_MESSAGE.replace('"', "'"),
        ),
        *(
            f"{VALID_MESSAGE} x",
            f"{VALID_MESSAGE}{VALID_MESSAGE}",
            f"{VALID_MESSAGE}, 1",
            f"{VALID_MESSAGE}]",
            message_with_fields(totalAmount="NaN"),
            message_with_fields(x="01"),
        ),
    ],
    "not_object": [
        "null",
        "7",
        "true",
        f"[{VALID_MESSAGE}]",
        json.dumps(VALID_MESSAGE),
    ],
    "missing_key": [
        "{}",
        message_with_fields(currency=None),
        VALID_MESSAGE.replace("productId", "productID"),
        to_json(make_sale(), SNAKE),
    ],
    "bad_value": [
        *(
            message_with_fields(totalAmount=text)
            for text in (
                "null",
                '"NaN"',
                '"inf"',
                "1e999",
                '""',
                "true",
                "[1]",
                '"1,5"',
            )
        ),
        *(message_with_fields(productPrice=text) for text in ('"12d"', '"0x10"')),
        *(
            message_with_fields(productQuantity=text)
            for text in ("null", '"2.7"', "2147483648", '"-2147483649"', "1e30", "true")
        ),
        *(
            message_with_date(text)
            for text in (
                "2024-1-2",
                " 2024-01-02",
                "2024",
                "2023-02-29",
                "2024-01-02Z",
                "2024-01-02\n",
            )
        ),
        *(
            message_with_date(f"2024-01-02T{time}")
            for time in ("", "24:00", "03:60", "03:04:60", "03:04:05.", "03:04 UTC")
        ),
        message_with_fields(transactionDate="1700000000"),
        message_with_fields(productPrice="null", transactionId="null"),
    ],
    "null_key": [
        message_with_fields(transactionId="null"),
        message_with_fields(productCategory="null", currency=json.dumps("x" * 256)),
    ],
    "too_long": [message_with_fields(customerId=json.dumps("x" * 255 + " "))],
}


@pytest.fixture(scope="module")
def parse(frame):
    def parse_payloads(payloads, *wire_formats):
        messages_df = frame(
            [make_message(seq, payload) for seq, payload in enumerate(payloads)],
            MESSAGE_DDL,
        )
        return {
            row["msg_value"]: row
            for row in collect_dicts(parse_messages(messages_df, *wire_formats))
        }

    return parse_payloads


@pytest.fixture(scope="module")
def parsed(parse):
    rejected = [payload for payloads in REJECTED.values() for payload in payloads]
    return parse([payload for payload, _ in ACCEPTED.values()] + rejected, CAMEL)


@pytest.mark.parametrize("case", ACCEPTED)
def test_accepted_message_parses_to_typed_columns(parsed, case):
    payload, overrides = ACCEPTED[case]
    assert parsed[payload]["reject_reason"] is None
    assert {
        name: parsed[payload][name] for name in TRANSACTION_COLUMNS
    } == make_sale() | overrides


@pytest.mark.parametrize("reason", REJECTED)
def test_rejected_messages_get_first_applicable_reason(parsed, reason):
    assert [
        payload
        for payload in REJECTED[reason]
        if parsed[payload]["reject_reason"] != reason
    ] == []


def test_snake_case_requires_total_amount(parse):
    complete = to_json(make_sale(), SNAKE)
    without_total = complete.replace("total_amount", "other")
    reasons = {
        payload: row["reject_reason"]
        for payload, row in parse(
            [complete, without_total, VALID_MESSAGE], SNAKE
        ).items()
    }
    assert reasons == {
        complete: None,
        without_total: "missing_key",
        VALID_MESSAGE: "missing_key",
    }


def test_fallback_format_parses_messages_rejected_by_primary(parse):
    snake = to_json(make_sale("t2"), SNAKE)
    invalid = message_with_fields(productPrice="null")
    rows = parse([VALID_MESSAGE, snake, invalid], CAMEL, SNAKE)
    assert [rows[payload]["transaction_id"] for payload in (VALID_MESSAGE, snake)] == [
        "t1",
        "t2",
    ]
    assert [
        rows[payload]["reject_reason"] for payload in (VALID_MESSAGE, snake, invalid)
    ] == [None, None, "bad_value"]


def test_explode_json_members_reports_json_types(frame):
    payloads = [
        r'{"a": "1", "b": 1.5, "c": null, "d": [{}], "e": {"f": 1}, "": true}',
        '{"g": NaN}',
        "[1]",
    ]
    members_df = explode_json_members(
        frame(
            [make_message(seq, payload) for seq, payload in enumerate(payloads)],
            MESSAGE_DDL,
        )
    )
    assert dict(collect_sorted_tuples(members_df.drop("seq"))) == {
        "": "boolean",
        "a": "string",
        "b": "number",
        "c": "null",
        "d": "array",
        "e": "object",
    }
