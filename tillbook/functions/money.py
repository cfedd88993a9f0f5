"""Column expressions for monetary amounts and for balances that support exact retraction.

Adding a double and later subtracting it leaves floating-point error, so totals that receive corrections
are stored as a *balance*: an exact decimal sum. Non-finite amounts and those too large for the decimal
are summed and counted separately, to avoid overflow and loss of precision in small amounts.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

HALF_CENT = 0.005

_EXACT_TYPE = "decimal(38,9)"
_EXACT_LIMIT = "1e15d"
BALANCE_TYPE = f"struct<exact: {_EXACT_TYPE}, outsized: double, n_outsized: bigint>"


def is_finite(column: Column | str) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null."""
    return F.abs(column) < float("inf")


def finite_or_null(column: Column | str) -> Column:
    column = F.col(column) if isinstance(column, str) else column
    return F.when(is_finite(column), column)


def sales_amount(total_col: str = "total_amount") -> Column:
    """Return a transaction's contribution to sales: its total, or 0 if that is null or non-finite."""
    return F.expr(f"if(abs({total_col}) < double('inf'), {total_col}, 0d)")


def expected_total() -> Column:
    """Return price times quantity, unrounded, or null if the result isn't finite."""
    return finite_or_null(F.col("product_price") * F.col("product_quantity"))


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount in currency units to two decimal places."""
    return F.round(amount, 2)


def sum_where(condition: Column, amount_col: str) -> Column:
    """Sum the amounts of rows matching `condition`; other rows contribute 0."""
    return F.sum(F.when(condition, F.col(amount_col)).otherwise(0.0))


def to_balance(amount_col: str) -> Column:
    return F.expr(
        f"""if(abs({amount_col}) < {_EXACT_LIMIT},
            struct(cast({amount_col} AS {_EXACT_TYPE}) AS exact, 0d AS outsized, 0L AS n_outsized),
            struct(cast(0 AS {_EXACT_TYPE}) AS exact, {amount_col} AS outsized, 1L AS n_outsized))"""
    )


def to_reversal(amount_col: str) -> Column:
    """Return the balance that cancels `to_balance(amount_col)`."""
    return F.expr(
        f"""if(abs({amount_col}) < {_EXACT_LIMIT},
            struct(cast(-{amount_col} AS {_EXACT_TYPE}) AS exact, 0d AS outsized, 0L AS n_outsized),
            struct(cast(0 AS {_EXACT_TYPE}) AS exact, -{amount_col} AS outsized, -1L AS n_outsized))"""
    )


def sum_balances(
    balance_col: str = "balance", over: WindowSpec | None = None
) -> Column:
    """Sum balances field by field within a group, or within the window `over` if given."""
    sums = {
        field: F.expr(f"sum({balance_col}.{field})")
        for field in ("exact", "outsized", "n_outsized")
    }
    return F.struct(
        *(
            (total.over(over) if over else total).alias(field)
            for field, total in sums.items()
        )
    )


def balance_amount(balance_col: str = "balance") -> Column:
    """Convert a balance struct to a double."""
    return F.expr(
        f"double({balance_col}.exact) + if({balance_col}.n_outsized = 0, 0d, {balance_col}.outsized)"
    )
