"""Parse JSON messages into typed transactions, recording a reason for every rejected message.

Reject reasons, in order of precedence:

malformed    the value is null, blank or not strict JSON
not_object   the value is valid JSON but not an object
missing_key  a required field is missing; names are case-sensitive, and a null field counts as present
bad_value    price, quantity, total or date is null, unparseable, non-finite or out of range
null_key     the id or the category is null
too_long     a string field exceeds the column length limit

Parsing uses Spark's variant type because `from_json` can't distinguish a missing field from a null
one and doesn't parse quoted numbers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.wire import WireFormat
from tillbook.operators.arrival import order_columns
from tillbook.operators.constraints import is_too_long
from tillbook.schemas import (
    KEY_COLUMNS,
    TEXT_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSACTION_TYPES,
)

_NUMBER = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_INTEGER = r"\A *[+-]?\d++ *\z"
_HOUR, _SIXTY = r"(?:[01]\d|2[0-3])", r"[0-5]\d"
# An ISO date with optional time and offset. Group 1 captures the local timestamp; an offset requires a time.
_TIMESTAMP = (
    rf"\A((?!0000)\d{{4}}-\d\d-\d\d(?:\z|[T ]{_HOUR}:{_SIXTY}(?::{_SIXTY}(?:\.\d++)?)?))"
    rf"(?:Z|[+-]{_HOUR}:?{_SIXTY})?\z"
)


def parse_messages(
    messages: DataFrame, wire_format: WireFormat, *fallbacks: WireFormat
) -> DataFrame:
    """Add the twelve transaction columns, `total_absent` and `reject_reason` to every message.

    `reject_reason` is null for accepted messages. A message rejected by `wire_format` is tried against
    each of the `fallbacks`; if all fail, the reason from `wire_format` is reported. Supports streaming.
    """
    df = _with_frame(messages)
    if not fallbacks:
        # A generator blocks predicate pushdown, so filtering the result doesn't repeat the parsing.
        return _with_typed_values(df, wire_format).selectExpr(
            *messages.columns, f"inline(array({_reading(wire_format)}))"
        )

    formats_by_alias = {
        f"_as_{candidate.name}": candidate for candidate in (wire_format, *fallbacks)
    }
    for alias, candidate in formats_by_alias.items():
        typed_df = _with_typed_values(df, candidate)
        df = typed_df.selectExpr(
            *df.columns, f"explode(array({_reading(candidate)})) AS {alias}"
        )
    first_accepted = " ".join(
        f"WHEN {alias}.reject_reason IS NULL THEN {alias}" for alias in formats_by_alias
    )
    return df.selectExpr(
        *messages.columns,
        f"inline(array(CASE {first_accepted} ELSE _as_{wire_format.name} END))",
    )


def select_accepted(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return accepted messages with their `order_columns`, the twelve transaction columns and `extra_cols`."""
    return parsed.filter("reject_reason IS NULL").selectExpr(
        *order_columns(parsed), *TRANSACTION_COLUMNS, *extra_cols
    )


def select_rejected(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return rejected messages with their `seq`, raw payload, reject reason and `extra_cols`."""
    return parsed.filter("reject_reason IS NOT NULL").selectExpr(
        "seq", "msg_value", "reject_reason", *extra_cols
    )


def clear_accepted_text(parsed: DataFrame) -> DataFrame:
    """Null out the raw key and value of accepted messages.

    Only the quarantine needs them, and clearing them more than halves the cached size.
    """
    raw_cols = [name for name in ("msg_key", "msg_value") if name in parsed.columns]
    return parsed.withColumns(
        {name: F.expr(f"if(reject_reason IS NULL, NULL, {name})") for name in raw_cols}
    )


def extract_transaction_ids(messages: DataFrame, wire_format: WireFormat) -> DataFrame:
    """Extract the same `transaction_id` as `parse_messages`, at a fraction of the cost."""
    id_sql = f"try_variant_get(_frame, '$[0].{wire_format.members['transaction_id']}', 'string')"
    return _with_frame(messages).selectExpr(f"{id_sql} AS transaction_id")


def with_json_object(messages: DataFrame) -> DataFrame:
    """Add `members`, a map of field names to variants; null unless `msg_value` is a single strict JSON object."""
    members_sql = (
        "if(_is_json, try_variant_get(_frame, '$[0]', 'map<string, variant>'), NULL)"
    )
    return _with_frame(messages).selectExpr(
        *messages.columns, f"explode(array({members_sql})) AS members"
    )


def explode_json_members(messages: DataFrame) -> DataFrame:
    """Return one row of `seq`, `member_name` and `json_type` per top-level field of each JSON object."""
    members = with_json_object(messages).selectExpr(
        "seq", "explode(members) AS (member_name, member)"
    )
    json_type = """CASE substring_index(schema_of_variant(member), '<', 1)
        WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END"""
    return members.select("seq", "member_name", F.expr(json_type).alias("json_type"))


def _with_frame(messages: DataFrame) -> DataFrame:
    """Parse each payload once, as the first element of the variant `_frame`, and add `_is_json`.

    Spark's parser ignores anything after the first JSON value, so the payload is wrapped as
    `[value, hash of value]` to detect trailing content.
    """
    framed_df = messages.selectExpr(
        "*",
        "explode(array(try_parse_json(concat('[', msg_value, ',', xxhash64(msg_value), ']')))) AS _frame",
    )
    return framed_df.selectExpr(
        "*",
        "try_variant_get(_frame, '$[1]', 'bigint') <=> xxhash64(msg_value) AS _is_json",
    )


def _with_typed_values(df: DataFrame, wire_format: WireFormat) -> DataFrame:
    """Add `_text`, a struct of the format's fields as strings, and a `_<name>` column for each typed value."""
    fields_ddl = ", ".join(
        f"`{field}`: string" for field in wire_format.members.values()
    )
    text_df = df.selectExpr(
        "*", f"try_variant_get(_frame, '$[0]', 'struct<{fields_ddl}>') AS _text"
    )
    return text_df.selectExpr(
        "*",
        *(
            f"{_typed_value_sql(wire_format, column)} AS _{column}"
            for column in TRANSACTION_COLUMNS
        ),
    )


def _reading(wire_format: WireFormat) -> str:
    """Build SQL for a struct of the twelve typed values, `total_absent` and `reject_reason`."""
    values_sql = ", ".join(f"_{column} AS {column}" for column in TRANSACTION_COLUMNS)
    status_sql = f"{_is_absent(wire_format, 'total_amount')} AS total_absent, {_reject_reason_sql(wire_format)} AS reject_reason"
    return f"struct({values_sql}, {status_sql})"


def _text_sql(wire_format: WireFormat, column: str) -> str:
    return f"_text.`{wire_format.members[column]}`"


def _variant_sql(wire_format: WireFormat, column: str) -> str:
    return f"try_variant_get(_frame, '$[0].{wire_format.members[column]}')"


def _is_absent(wire_format: WireFormat, column: str) -> str:
    return f"({_text_sql(wire_format, column)} IS NULL AND {_variant_sql(wire_format, column)} IS NULL)"


def _typed_value_sql(wire_format: WireFormat, column: str) -> str:
    """Build SQL that casts a field to its column's type, yielding null if it can't be parsed."""
    text = _text_sql(wire_format, column)
    variant = _variant_sql(wire_format, column)
    match TRANSACTION_TYPES[column]:
        case "double":
            is_optional = column == "total_amount" and wire_format.total_is_optional
            default = (
                f"WHEN {_is_absent(wire_format, column)} THEN 0d" if is_optional else ""
            )
            return f"CASE WHEN {text} RLIKE r'{_NUMBER}' THEN try_cast({text} AS double) {default} END"
        case "int":
            # Fractional JSON numbers are truncated, but quoted fractional numbers are invalid.
            return f"""CASE WHEN {text} RLIKE r'{_INTEGER}' THEN try_cast({text} AS int)
                WHEN schema_of_variant({variant}) RLIKE '^(DECIMAL|DOUBLE)'
                THEN try_cast({variant} AS int) END"""
        case "timestamp_ntz":
            return (
                f"try_cast(regexp_extract({text}, r'{_TIMESTAMP}', 1) AS timestamp_ntz)"
            )
        case _:
            return text


def _reject_reason_sql(wire_format: WireFormat) -> str:
    bad_value_conditions = [
        (
            f"(abs(_{column}) < double('inf')) IS NOT TRUE"
            if dtype == "double"
            else f"_{column} IS NULL"
        )
        for column, dtype in TRANSACTION_TYPES.items()
        if dtype != "string"
    ]
    checks = {
        "malformed": ["NOT _is_json"],
        "not_object": ["_text IS NULL"],
        "missing_key": [
            _is_absent(wire_format, column) for column in wire_format.required_columns
        ],
        "bad_value": bad_value_conditions,
        "null_key": [f"_{column} IS NULL" for column in KEY_COLUMNS],
        "too_long": [is_too_long(f"_{column}") for column in TEXT_COLUMNS],
    }
    cases = " ".join(
        f"WHEN {' OR '.join(conditions)} THEN '{reason}'"
        for reason, conditions in checks.items()
    )
    return f"CASE {cases} END"
