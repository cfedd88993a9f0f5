"""Reprocess quarantined messages using a different wire format."""

from pyspark.sql import DataFrame

from tillbook.functions.wire import SNAKE, WireFormat
from tillbook.ledger import QUARANTINE, Ledger
from tillbook.operators.parsing import select_accepted, parse_messages
from tillbook.session import cached, truncate_lineage
from tillbook.sinks.database import Database


def redrive(
    ledger: Ledger, wire_format: WireFormat = SNAKE, database: Database | None = None
) -> DataFrame:
    """Apply quarantined messages that are valid in `wire_format` to the ledger and remove them from quarantine.

    Each message keeps its original position, so it cannot overwrite a version that arrived later.
    Returns the recovered messages with their `outcome` ('inserted', 'updated' or 'superseded') and
    the resulting `sales_change`. If the ledger is replicated to a database, `database` must be passed.
    """
    quarantined = ledger.quarantine(*QUARANTINE.optional).withColumnRenamed(
        "reject_reason", "first_reason"
    )
    with cached(parse_messages(quarantined, wire_format)) as reparsed:
        recovered = select_accepted(reparsed)
        still_rejected = reparsed.filter("reject_reason IS NOT NULL").selectExpr(
            "seq", "msg_value", "first_reason AS reject_reason", *QUARANTINE.optional
        )
        n_recovered = recovered.count()
        with ledger.booking(recovered, ledger.held(recovered, n_recovered)) as booking:
            report = truncate_lineage(_build_outcomes(recovered, booking.applied))
            if n_recovered:
                if database:
                    database.upsert(booking.changed_rows())
                ledger.warehouse.commit(
                    *booking.writes(), QUARANTINE.replace(still_rejected)
                )
    return report


def _build_outcomes(recovered: DataFrame, applied: DataFrame) -> DataFrame:
    changes = applied.selectExpr(
        "seq",
        "if(replaced_amount IS NULL, 'inserted', 'updated') AS outcome",
        "round(total_amount - coalesce(replaced_amount, 0), 2) AS sales_change",
    )
    outcomes = recovered.select("seq", "transaction_id", "total_amount").join(
        changes, "seq", "left"
    )
    return outcomes.fillna({"outcome": "superseded", "sales_change": 0.0})
