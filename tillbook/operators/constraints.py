"""Constraints on the keyed tables: non-null keys and a maximum text length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.schemas import KEY_COLUMNS, MAX_TEXT_LENGTH, TEXT_COLUMNS


def is_too_long(text: str) -> str:
    """Return a SQL predicate that is true when `text` exceeds `MAX_TEXT_LENGTH` characters.

    Byte length is checked first because it is already known, while counting code points requires a scan.
    """
    return f"(octet_length({text}) > {MAX_TEXT_LENGTH} AND char_length({text}) > {MAX_TEXT_LENGTH})"


def _violation_sql(column: str) -> str:
    null_key_clause = (
        f"WHEN {column} IS NULL THEN 'null_key'" if column in KEY_COLUMNS else ""
    )
    return f"CASE {null_key_clause} WHEN {is_too_long(column)} THEN 'too_long' END"


def satisfies_constraints() -> Column:
    return F.expr(
        " AND ".join(f"{_violation_sql(column)} IS NULL" for column in TEXT_COLUMNS)
    )


def find_violations(records: DataFrame) -> DataFrame:
    """Return one row per distinct record and invalid column, with `column_name`, `violation` and `text_length`."""
    violation_structs = ", ".join(
        f"struct('{column}' AS column_name, {_violation_sql(column)} AS violation,"
        f" char_length({column}) AS text_length)"
        for column in TEXT_COLUMNS
    )
    invalid_records = records.filter(~satisfies_constraints()).dropDuplicates(["seq"])
    return invalid_records.selectExpr(
        "*", f"inline(array({violation_structs}))"
    ).filter("violation IS NOT NULL")
