"""Data quality checks on stored transactions for problems that upserts by ID can't catch."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import seconds_between
from tillbook.functions.money import (
    HALF_CENT,
    finite_or_null,
    is_finite,
    expected_total,
    round_to_cents,
)
from tillbook.operators.ordered import OrderedGroups, Lag, RunningMax, RunningSum
from tillbook.operators.quantiles import exact_quantiles
from tillbook.operators.skew import LookupTable
from tillbook.schemas import GUEST_CUSTOMER_ID
from tillbook.session import truncate_lineage


def find_total_mismatches(transactions_df: DataFrame) -> DataFrame:
    """Return transactions whose total isn't price times quantity, or can't be verified, with the `shortfall`."""
    totals_df = transactions_df.select(
        "transaction_id", "total_amount", expected_total().alias("expected_amount")
    )
    total = finite_or_null("total_amount")
    shortfall = F.col("expected_amount") - total
    problem = (
        F.when(F.col("expected_amount").isNull(), "unverifiable")
        .when(total.isNull(), "no_total")
        .when(
            F.abs(shortfall) > HALF_CENT,
            F.when(total == 0, "zero_total").otherwise("mismatch"),
        )
    )
    return totals_df.select(
        "transaction_id",
        problem.alias("problem"),
        "total_amount",
        "expected_amount",
        round_to_cents(shortfall).alias("shortfall"),
    ).filter("problem IS NOT NULL")


def find_duplicate_charges(
    transactions_df: DataFrame, within_seconds: float = 60
) -> DataFrame:
    """Return charges at most `within_seconds` after one with the same customer, product, currency and amount."""
    keys = ["customer_id", "product_id", "currency", "total_amount"]
    order_cols = ["transaction_date", "transaction_id"]
    charges_df = (
        transactions_df.select(*keys, *order_cols)
        .dropna()
        .filter(is_finite("total_amount"))
        .filter("total_amount > 0")
    )
    lagged_df = OrderedGroups(charges_df, keys, order_cols).annotate(
        charges_df, previous=Lag(*order_cols)
    )
    return lagged_df.select(
        "transaction_id",
        F.col("previous.transaction_id").alias("previous_id"),
        "customer_id",
        "product_id",
        "total_amount",
        seconds_between("previous.transaction_date", "transaction_date").alias(
            "gap_seconds"
        ),
    ).filter(F.col("gap_seconds") <= within_seconds)


def match_refunds(transactions_df: DataFrame) -> DataFrame:
    """Match each refund (negative quantity) to the customer's latest purchase of that product as of the refund time.

    A refund is offset against units the customer has bought and not yet returned; `unmatched_units` is the excess.
    `status` is 'no_purchase' if there is no prior purchase, 'excessive' if too few units remain, and 'matched'
    otherwise. Refunds on the shared guest account ('guest') or without a customer, product or date ('incomplete')
    can't be matched, so all their units are unmatched.
    """
    keys = ["customer_id", "product_id"]
    order_cols = ["transaction_date", "is_refund", "transaction_id"]
    unmatchable_status_sql = f"""CASE WHEN customer_id IS NULL OR product_id IS NULL OR transaction_date IS NULL THEN 'incomplete'
        WHEN customer_id = '{GUEST_CUSTOMER_ID}' THEN 'guest' END"""
    movements_df = transactions_df.filter("product_quantity != 0").selectExpr(
        "transaction_id",
        *keys,
        "transaction_date",
        "-bigint(product_quantity) AS units",
        "product_quantity < 0 AS is_refund",
        f"{unmatchable_status_sql} AS status",
    )
    matchable_df = movements_df.filter("status IS NULL")
    matchable_df = truncate_lineage(
        LookupTable(
            matchable_df.filter("is_refund").select(*keys).distinct(), keys
        ).join_to(matchable_df, "left_semi")
    )
    groups = OrderedGroups(matchable_df, keys, order_cols)
    purchase = F.when(
        ~F.col("is_refund"), F.struct("transaction_date", "transaction_id")
    )
    annotated_df = groups.annotate(
        matchable_df, purchase=RunningMax(purchase), deficit=RunningSum("units")
    )
    # Previously unmatched units don't carry over to later refunds, so count only the deficit above its prior maximum.
    annotated_df = groups.annotate(
        annotated_df, worst_before=RunningMax(F.expr("deficit - units"))
    )
    refunds_df = annotated_df.filter("is_refund").selectExpr(
        "transaction_id",
        *keys,
        "units",
        "purchase.transaction_id AS purchase_id",
        "datediff(date(transaction_date), date(purchase.transaction_date)) AS days_since",
        "greatest(deficit - worst_before, 0) AS unmatched_units",
        """CASE WHEN purchase IS NULL THEN 'no_purchase'
            WHEN deficit > worst_before THEN 'excessive' ELSE 'matched' END AS status""",
    )
    unmatchable_df = movements_df.filter("is_refund AND status IS NOT NULL")
    unmatchable_df = unmatchable_df.selectExpr(
        "transaction_id", *keys, "units", "units AS unmatched_units", "status"
    )
    return refunds_df.unionByName(unmatchable_df, allowMissingColumns=True)


def find_iqr_outliers(
    transactions_df: DataFrame, iqr_multiplier: float = 3
) -> DataFrame:
    """Return transactions more than `iqr_multiplier` IQRs outside the quartiles of their category and currency."""
    keys = ["category", "currency"]
    amounts_df = (
        transactions_df.filter(is_finite("total_amount"))
        .selectExpr(
            "transaction_id", "product_category AS category", "currency", "total_amount"
        )
        .dropna(subset=keys)
        .withColumn("cents", F.round(F.col("total_amount") * 100))
    )
    quartiles_df = exact_quantiles(
        amounts_df, keys, "cents", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    margin_sql = f"{iqr_multiplier} * (q3 - q1)"
    return (
        LookupTable(quartiles_df, keys)
        .join_to(amounts_df)
        .filter(f"cents > q3 + {margin_sql} OR cents < q1 - {margin_sql}")
        .selectExpr(
            "transaction_id",
            *keys,
            "total_amount",
            "q1 / 100 AS q1",
            "q3 / 100 AS q3",
            "if(cents > q3, 'high', 'low') AS side",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count and exact distinct count, using a single table scan.

    String columns also get a blank count and maximum length, and double columns a count of non-finite values.
    """
    dtypes = dict(df.dtypes)
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, {'string(NULL)' if dtype == 'double' else f'string({name})'} AS text,"
        f" {name if dtype == 'double' else 'double(NULL)'} AS number)"
        for name, dtype in dtypes.items()
    )
    value_counts_df = (
        df.selectExpr(f"inline(array({structs_sql}))")
        .groupBy("column_name", "text", "number")
        .count()
    )
    # Add a zero-count row per column so that every column is profiled even when the table is empty.
    column_names_df = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(dtypes))).alias("column_name")
    )
    is_string, is_double = (
        F.col("column_name").isin([name for name in dtypes if dtypes[name] == dtype])
        for dtype in ("string", "double")
    )
    return (
        value_counts_df.unionByName(
            column_names_df.selectExpr("*", "0L AS count"), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(text IS NULL AND number IS NULL, count, 0)) AS n_null"),
            F.expr("count(text) + count(number) AS n_distinct"),
            F.when(is_string, F.expr("sum(if(trim(text) = '', count, 0))")).alias(
                "n_blank"
            ),
            F.when(is_string, F.expr("max(char_length(text))")).alias("max_length"),
            F.when(
                is_double,
                F.sum(F.when(~is_finite("number"), F.col("count")).otherwise(0)),
            ).alias("n_non_finite"),
        )
    )
