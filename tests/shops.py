"""Builders for small shop test datasets. All sales, names and malformed messages are synthetic."""

import json
import math
import os
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.functions.wire import CAMEL, SNAKE, WireFormat
from tillbook.sources.tables import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

NOON = datetime(2024, 1, 15, 12)

# Wall-clock times skipped and repeated by DST transitions in New York, the tests' session time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 0, 1)
DST_OVERLAP_TIME = datetime(2024, 11, 3, 1, 30)


def make_arrow_table(rows: list[dict | tuple], ddl: str) -> pa.Table:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, ddl.split(","))
        ]
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def get_sample_shop_dir(scale_factor: str) -> str:
    """Return the sample shop's data directory for scale factor sf0.001, sf0.01 or sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def write_shop(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet and return the data directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_sale(
    transaction_id: str | None = "t1", amount: float | None = 10.0, **values
) -> dict:
    return {
        "transaction_id": transaction_id,
        "product_id": "p1",
        "product_name": "Oak spoon",
        "product_category": "kitchenware",
        "product_price": 5.0,
        "product_quantity": 2,
        "product_brand": "Acme",
        "total_amount": amount,
        "currency": "USD",
        "customer_id": "ada",
        "transaction_date": NOON,
        "payment_method": "card",
    } | values


def make_record(seq: int, *args, **values) -> dict:
    return {"seq": seq, "arrived_at": NOON} | make_sale(*args, **values)


def to_json(transaction: dict, wire_format: WireFormat = CAMEL) -> str:
    fields = {
        field: transaction[column]
        for column, field in wire_format.members.items()
        if column in transaction
    }
    return json.dumps(fields, default=datetime.isoformat)


def make_message(
    seq: int, payload: dict | str | None, wire_format: WireFormat = CAMEL, **values
) -> dict:
    is_sale = isinstance(payload, dict)
    return {
        "seq": seq,
        "msg_key": payload["transaction_id"] if is_sale else None,
        "msg_value": to_json(payload, wire_format) if is_sale else payload,
        "arrived_at": NOON,
    } | values


def generate_skewed_dirty_shop(
    seed: int = 0, n_rows: int = 600
) -> dict[str, list[dict]]:
    """Generate dirty, skewed tables: one ID, customer, product and timestamp each cover about a third of the rows."""
    rng = random.Random(seed)

    def maybe_replace(default, *alternatives, rate: float = 0.15):
        return rng.choice(alternatives) if rng.random() < rate else default

    def generate_timestamp() -> datetime:
        boundary = rng.choice(
            [
                DST_GAP_TIME,
                DST_OVERLAP_TIME,
                datetime(2023, 12, 31, 23),
                datetime(2024, 9, 30, 23),
            ]
        )
        timestamp = boundary + timedelta(
            minutes=rng.randrange(-90, 90), days=rng.choice([0, 0, 0, 1, -6, -31, -366])
        )
        return maybe_replace(
            maybe_replace(timestamp, DST_GAP_TIME, rate=0.3),
            datetime(1970, 1, 1),
            rate=0.02,
        )

    def generate_sale(transaction_id: str | None) -> dict:
        price = maybe_replace(
            rng.choice([4.99, 4.99, 12.5, 80.0]), 0.0, -0.0, 8000.0, math.nan, math.inf
        )
        quantity = maybe_replace(rng.randint(1, 4), 0, -2)
        return {
            "transaction_id": transaction_id,
            "product_id": maybe_replace(
                maybe_replace(f"p{rng.randrange(14)}", "p0", rate=0.3),
                None,
                "",
                "\U0001f33f",
                "ｚ",
            ),
            "product_name": maybe_replace(
                rng.choice(
                    [
                        "Oak spoon",
                        "Folding steel-pan",
                        "Mini café cup 小型",
                        "soaking bowl",
                    ]
                ),
                *(None, "", "  ", 'a "b" \\ c\n', "\U0001f33f" * 255, "x" * 256),
            ),
            "product_category": maybe_replace(
                rng.choice(["kitchenware", "kitchenware", "camping", "café"]),
                *(None, "", "kitchenware ", "KITCHENWARE", "café", "o'clock"),
            ),
            "product_price": price,
            "product_quantity": quantity,
            "product_brand": maybe_replace(rng.choice(["Acme", "Oak & Co"]), None, ""),
            "total_amount": maybe_replace(
                price * quantity, None, 0.0, 3.33, math.nan, -math.inf
            ),
            "currency": maybe_replace(
                rng.choice(["USD", "USD", "EUR"]), None, " eur ", "usd", "CHF", "\tEUR"
            ),
            "customer_id": maybe_replace(
                maybe_replace(f"c{rng.randrange(25)}", "guest", rate=0.33),
                None,
                "",
                "Guest",
            ),
            "transaction_date": generate_timestamp(),
            "payment_method": maybe_replace(rng.choice(["card", "wallet"]), None),
        }

    def generate_change_log() -> list[dict]:
        rows = []
        sent_sales = []
        current_time = DST_GAP_TIME - timedelta(hours=5)
        for i in range(n_rows):
            transaction_id = maybe_replace(
                f"t{rng.randrange(n_rows // 3)}", "hot", rate=0.33
            )
            sale = generate_sale(
                maybe_replace(transaction_id, None, "", "hot ", "HOT", rate=0.05)
            )
            if sent_sales and rng.random() < 0.25:
                sale = rng.choice(sent_sales[-5:]) | maybe_replace(
                    {}, {"payment_method": "cash"}, {"total_amount": 7.0}
                )
            sent_sales.append(sale)
            current_time += maybe_replace(
                timedelta(minutes=4),
                timedelta(days=7),
                timedelta(days=2),
                rate=0.06 * (i > 99),
            )
            arrived_at = maybe_replace(
                current_time,
                current_time - timedelta(days=40),
                current_time - timedelta(days=1),
                rate=0.05,
            )
            rows.append({"seq": (i - 3) * 10**12, "arrived_at": arrived_at} | sale)
        return rows

    def generate_messages(
        wire_format: WireFormat, wrong_format: WireFormat
    ) -> list[dict]:
        rows = []
        for row in generate_change_log():
            fields = {
                name: value
                for name, value in row.items()
                if name != maybe_replace(None, "total_amount", "currency")
            }
            payload = to_json(fields, maybe_replace(wire_format, wrong_format))
            dirty_payloads = (
                None,
                "",
                " ",
                "null",
                "7",
                "{}",
                payload[:-9],
                f"[{payload}]",
                f"{payload} x",
                payload[:-1] + ',"x":[{}]}',
            )
            key = maybe_replace(row["transaction_id"], None, "other")
            rows.append(
                make_message(
                    row["seq"],
                    maybe_replace(payload, *dirty_payloads),
                    msg_key=key,
                    arrived_at=row["arrived_at"],
                )
            )
        return rng.sample(rows, len(rows))

    def inject_nulls(row: dict) -> dict:
        return row | maybe_replace(
            {},
            {"transaction_date": None},
            {"product_price": None},
            {"product_quantity": None},
        )

    def generate_stored_total() -> float | None:
        return maybe_replace(
            rng.choice([0.0, 4.99, 9.98, 160.0]), None, math.nan, math.inf
        )

    changes = generate_change_log()
    changes += [changes[7]] * (n_rows // 2) + rng.sample(changes, n_rows // 20)
    days = sorted({generate_timestamp().date() for _ in range(30)} | {date(2022, 5, 5)})
    stored_ids = ["hot", "", *(f"t{2 * i}" for i in range(n_rows))]
    tables = {
        "txn_messages": generate_messages(CAMEL, SNAKE),
        "txn_messages_snake": generate_messages(SNAKE, CAMEL),
        "txn_changes": rng.sample(changes, len(changes)),
        "stored_transactions": [
            inject_nulls(generate_sale(stored_id)) for stored_id in stored_ids
        ],
        "txn_outbox": [
            inject_nulls(generate_sale(f"t{rng.randrange(50)}")) for _ in range(100)
        ]
        * 2,
        "stored_category_totals": [
            {
                "transaction_date": day,
                "category": category,
                "total_sales": generate_stored_total(),
            }
            for day in days
            for category in ("kitchenware", "camping", "toys")
        ],
        "stored_day_totals": [
            {"transaction_date": day, "total_sales": generate_stored_total()}
            for day in days
        ],
        "stored_month_totals": [
            {
                "sales_year": 2024,
                "sales_month": month,
                "total_sales": generate_stored_total(),
            }
            for month in range(2, 13)
        ],
        "currency_rates": [
            {
                "rate_date": day,
                "currency": currency,
                "usd_per_unit": maybe_replace(1 + rng.random(), None, 0.0, math.nan),
            }
            for day in days[3::2]
            for currency in ("EUR", "USD", "chf")
        ],
    }

    offsets = [9 * 10**9, 500, 0]
    partitioned_messages = []
    for message in sorted(generate_messages(CAMEL, SNAKE), key=lambda row: row["seq"]):
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.randint(1, 3)
        lag = timedelta(days=5 * partition)
        metadata = {
            "msg_partition": partition,
            "msg_offset": offsets[partition],
            "fetched_at": message["arrived_at"] + lag,
        }
        partitioned_messages.append(
            message | metadata | {"arrived_at": message["arrived_at"].replace(minute=0)}
        )
    partitioned_messages += [partitioned_messages[9]] * (n_rows // 2) + rng.sample(
        partitioned_messages, n_rows // 20
    )
    indexed_sales = [*tables["stored_transactions"][::2], make_sale("gone")]
    documents_by_id = {
        row["transaction_id"]: to_json(row, SNAKE) for row in indexed_sales
    }
    return tables | {
        "txn_messages_partitioned": rng.sample(
            partitioned_messages, len(partitioned_messages)
        ),
        "stored_documents": [
            (doc_id, maybe_replace(document, None, "", "{}"))
            for doc_id, document in documents_by_id.items()
        ],
    }
