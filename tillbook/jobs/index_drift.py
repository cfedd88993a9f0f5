"""Detect drift between an index and its source transactions, and repair only the affected documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.wire import JSON_OPTIONS, SNAKE, encode_transaction
from tillbook.operators.parsing import with_json_object
from tillbook.schemas import TRANSACTION_TYPES
from tillbook.session import truncate_lineage
from tillbook.sinks.documents import DocumentIndex


def find_drift(documents: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each `doc_id` that needs repair, with its `drift` type and expected `document`.

    A transaction without a document is 'missing', and a document without a transaction is 'orphaned'. A document is
    'outdated' unless it is a JSON object with exactly its transaction's fields and values; only the ID may be absent.
    Field order, whitespace, escaping and number formatting are ignored.
    """
    stored = documents.selectExpr("doc_id", "document AS msg_value")
    joined = with_json_object(
        stored.join(transactions, F.expr("doc_id = transaction_id"), "full")
    )
    has_id = "map_contains_key(members, 'transaction_id')"
    checks = [
        f"size(members) = {len(TRANSACTION_TYPES) - 1} + int({has_id})",
        f"(NOT {has_id} OR {_field_matches_sql('transaction_id')})",
        *(
            _field_matches_sql(name)
            for name in TRANSACTION_TYPES
            if name != "transaction_id"
        ),
    ]
    drift_sql = f"""CASE WHEN doc_id IS NULL THEN 'missing' WHEN transaction_id IS NULL THEN 'orphaned'
        WHEN ({" AND ".join(checks)}) IS NOT TRUE THEN 'outdated' END"""
    drifted = joined.withColumn("drift", F.expr(drift_sql)).filter("drift IS NOT NULL")
    expected_document = F.when(
        F.expr("transaction_id IS NOT NULL"), encode_transaction(SNAKE)
    )
    return drifted.select(
        F.coalesce("doc_id", "transaction_id").alias("doc_id"),
        "drift",
        expected_document.alias("document"),
    )


def repair_index(index: DocumentIndex, transactions: DataFrame) -> DataFrame:
    """Upsert or delete the documents flagged by `find_drift` in one write, and return each `doc_id` and `drift`.

    A repair inherits the version of the entry it replaces, so newer messages still take precedence.
    """
    versions = index.entries().select("doc_id", "arrival", "seq")
    repairs = truncate_lineage(
        find_drift(index.read(), transactions).join(versions, "doc_id", "left")
    )
    if not repairs.isEmpty():
        index.put(repairs.withColumn("deleted", F.expr("drift = 'orphaned'")))
    return repairs.select("doc_id", "drift")


def _field_matches_sql(name: str) -> str:
    actual = f"members['{name}']"
    expected = name
    type_pattern = "^STRING"
    cast_type = "string"
    if TRANSACTION_TYPES[name] == "timestamp_ntz":
        # Match the encoder's format; `date_format` would convert through the session time zone.
        options = (
            f"""map('timestampNTZFormat', "{JSON_OPTIONS["timestampNTZFormat"]}")"""
        )
        expected = f"""if({name} IS NULL, NULL, btrim(to_json(array({name}), {options}), '["]'))"""
    elif TRANSACTION_TYPES[name] != "string":
        expected = f"if(abs(double({name})) < double('inf'), double({name}), NULL)"
        type_pattern = "^(BIGINT|DECIMAL|DOUBLE)"
        cast_type = "double"
    return f"""if({expected} IS NULL, is_variant_null({actual}),
        schema_of_variant({actual}) RLIKE '{type_pattern}' AND try_cast({actual} AS {cast_type}) = {expected})"""
