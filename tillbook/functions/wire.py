"""The camelCase and snake_case JSON wire formats for transactions, with serialization helpers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import finite_or_null
from tillbook.schemas import TRANSACTION_COLUMNS, TRANSACTION_TYPES

# Serialize null fields explicitly, and always format timestamps with six fractional digits and no offset.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class WireFormat:
    """`members` maps each transaction column to its JSON field name. An optional total defaults to 0."""

    name: str
    members: Mapping[str, str]
    total_is_optional: bool

    @property
    def required_columns(self) -> list[str]:
        return [
            column
            for column in self.members
            if column != "total_amount" or not self.total_is_optional
        ]


def _camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


CAMEL = WireFormat(
    "camel",
    {name: _camel_case(name) for name in TRANSACTION_COLUMNS},
    total_is_optional=True,
)
SNAKE = WireFormat(
    "snake", {name: name for name in TRANSACTION_COLUMNS}, total_is_optional=False
)
WIRE_FORMATS = {wire.name: wire for wire in (CAMEL, SNAKE)}


def encode_transaction(wire_format: WireFormat) -> Column:
    """Serialize the twelve transaction columns as strict JSON. Non-finite numbers, invalid in JSON, become null."""
    fields = [
        (finite_or_null(name) if data_type == "double" else F.col(name)).alias(
            wire_format.members[name]
        )
        for name, data_type in TRANSACTION_TYPES.items()
    ]
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def with_json_fields(df: DataFrame, json_col: str, schema_ddl: str) -> DataFrame:
    """Parse a JSON column using `schema_ddl` and append its fields as typed columns."""
    parsed = df.withColumn("_members", F.from_json(json_col, schema_ddl, JSON_OPTIONS))
    return parsed.select(*df.columns, "_members.*")
