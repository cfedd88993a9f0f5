"""Schemas for transactions, messages and change records."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRANSACTION_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("product_category", StringType()),
        StructField("product_price", DoubleType()),
        StructField("product_quantity", IntegerType()),
        StructField("product_brand", StringType()),
        StructField("total_amount", DoubleType()),
        StructField("currency", StringType()),
        StructField("customer_id", StringType()),
        StructField("transaction_date", TimestampNTZType()),
        StructField("payment_method", StringType()),
    ]
)
TRANSACTION_TYPES = {
    field.name: field.dataType.simpleString() for field in TRANSACTION_SCHEMA
}
TRANSACTION_COLUMNS = tuple(TRANSACTION_TYPES)
TEXT_COLUMNS = tuple(
    name for name, dtype in TRANSACTION_TYPES.items() if dtype == "string"
)

# The ID is the transactions table's primary key and the category is part of the totals key, so neither may be null.
KEY_COLUMNS = ("transaction_id", "product_category")

# Maximum string length in the keyed tables, in code points.
MAX_TEXT_LENGTH = 255

TRANSACTION_DDL = ", ".join(
    f"{name} {dtype}" for name, dtype in TRANSACTION_TYPES.items()
)

# `seq` is the arrival sequence number. It alone determines the latest version of a transaction.
VERSION_DDL = f"seq bigint, {TRANSACTION_DDL}"
CHANGE_DDL = f"{VERSION_DDL}, arrived_at timestamp_ntz"
MESSAGE_DDL = "seq bigint, msg_key string, msg_value string, arrived_at timestamp_ntz"
# A multi-partition topic has offsets instead of `seq`. Offsets only order messages within a partition.
OFFSET_MESSAGE_DDL = "msg_key string, msg_value string, arrived_at timestamp_ntz, msg_partition int, msg_offset bigint"

# Customer ID shared by all anonymous shoppers, so it does not reflect any individual customer's behavior.
GUEST_CUSTOMER_ID = "guest"
