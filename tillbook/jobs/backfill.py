"""Backfill an entire ledger in one batch run, which is far cheaper than streaming a long history."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tillbook.functions.money import balance_amount, sum_balances
from tillbook.functions.wire import CAMEL, WireFormat
from tillbook.ledger import QUARANTINE, TOTALS, TRANSACTIONS, Ledger
from tillbook.operators.parsing import (
    select_accepted,
    parse_messages,
    clear_accepted_text,
)
from tillbook.operators.totals import (
    LEVELS,
    MONTH,
    net_sales,
    roll_up,
    with_year_and_month,
)
from tillbook.operators.versions import to_sales, latest_versions
from tillbook.session import cached

# The ledger's transactions table, extended with the partition columns used by a backfill.
TRANSACTIONS_BY_MONTH = replace(
    TRANSACTIONS, ddl=f"{TRANSACTIONS.ddl}, {MONTH.key_ddl}"
)


def backfill(
    messages: DataFrame, ledger: Ledger, wire_format: WireFormat = CAMEL
) -> None:
    """Rebuild all ledger tables from `messages` and overwrite them in one atomic commit.

    The result matches the streaming job's output, so that job can resume from it.
    """
    with (
        cached(clear_accepted_text(parse_messages(messages, wire_format))) as parsed,
        cached(latest_versions(select_accepted(parsed))) as latest,
        cached(net_sales(to_sales(select_accepted(parsed)), to_sales(latest))) as sales,
    ):
        by_month = with_year_and_month(latest).hint("rebalance", *MONTH.key)
        balances = {
            level: roll_up(sales, level, sum_balances().alias("balance"))
            for level in LEVELS
        }
        ledger.warehouse.commit(
            TRANSACTIONS_BY_MONTH.replace(by_month, partition_by=MONTH.key),
            QUARANTINE.replace(parsed.filter("reject_reason IS NOT NULL")),
            *(
                TOTALS[level].replace(
                    balances[level].withColumn("total_sales", balance_amount())
                )
                for level in LEVELS
            ),
        )
