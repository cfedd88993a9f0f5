"""Transaction versioning: resolve current and prior versions and derive the resulting sales deltas.

A record with an existing transaction id is a new version of that transaction. The highest `seq` is
current, regardless of dates. Delivery is at-least-once, so duplicates with the same `seq` can occur.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import day_of
from tillbook.functions.money import sales_amount
from tillbook.operators.arrival import order_columns, version_order
from tillbook.operators.ordered import (
    Lead,
    OrderedGroups,
    GroupAggregate,
    Lag,
    RowNumber,
    RunningMax,
    WindowValue,
)
from tillbook.operators.ranking import latest_per_key
from tillbook.schemas import KEY_COLUMNS, TRANSACTION_COLUMNS

BY_ID = ["transaction_id"]
CONTENT_COLUMNS = tuple(
    name for name in TRANSACTION_COLUMNS if name != "transaction_id"
)
# The only transaction columns needed to compute totals.
SALE_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "product_category",
    "total_amount",
)


def filter_valid_changes(records: DataFrame) -> DataFrame:
    """Keep records with a non-null id and category. Invalid records never supersede a version."""
    return records.filter(" AND ".join(f"{name} IS NOT NULL" for name in KEY_COLUMNS))


def to_sales(versions: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Project versions to the columns used in totals: `transaction_date` as a date, `category` and `amount`."""
    return versions.select(
        *extra_cols,
        day_of("transaction_date").alias("transaction_date"),
        F.col("product_category").alias("category"),
        sales_amount().alias("amount"),
    )


def to_booked_sales(transactions: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Apply `to_sales` to stored transactions. Those with a null date or category are excluded from totals."""
    return to_sales(
        transactions.filter(
            "transaction_date IS NOT NULL AND product_category IS NOT NULL"
        ),
        *extra_cols,
    )


def with_prior_version(
    changes: DataFrame,
    stored: DataFrame | None = None,
    n_rows: int | None = None,
    **extra_cols: WindowValue,
) -> DataFrame:
    """Deduplicate changes and add `prior`, a struct of the version each one replaces; null for a new id.

    `stored` has at most one existing version per id, with the same columns. If it has a `seq`, changes
    up to that `seq` were already processed and are dropped. Otherwise it is treated as older than every
    change, and its `prior.seq` is null. `extra_cols` adds more columns computed over the same window.
    """
    columns = changes.columns
    prior = Lag(*(name for name in columns if name not in BY_ID))
    if stored is None:
        groups = OrderedGroups(changes, BY_ID, ["seq"], n_rows)
        return groups.distinct(changes, prior=prior, **extra_cols).selectExpr(
            *columns, "prior", *extra_cols
        )

    changes = changes.selectExpr("*", "false AS _held")
    groups = OrderedGroups(changes, BY_ID, ["seq", "_held"], n_rows)
    versions = changes.unionByName(
        stored.selectExpr("*", "true AS _held"), allowMissingColumns=True
    )
    high_water_mark = (
        {"_seen": GroupAggregate(F.max, F.expr("if(_held, seq, NULL)"))}
        if "seq" in stored.columns
        else {}
    )
    with_prior = groups.distinct(
        versions, prior=prior, **high_water_mark, **extra_cols
    ).filter("NOT _held")
    return (
        with_prior.filter("_seen IS NULL OR seq > _seen")
        if high_water_mark
        else with_prior
    ).selectExpr(*columns, "prior", *extra_cols)


def latest_versions(changes: DataFrame) -> DataFrame:
    """Return the latest change for each id, by arrival order."""
    return latest_per_key(changes, BY_ID, version_order(changes))


def latest_with_prior(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest change per id with `prior`, a struct of its `stored` version; null for a new id.

    Intermediate changes cancel out, so this is sufficient to update totals. If `stored` has
    `order_columns`, changes that aren't newer than the stored version are dropped.
    """
    values_sql = ", ".join(name for name in stored.columns if name not in BY_ID)
    prior_df = stored.selectExpr(*BY_ID, f"struct({values_sql}) AS prior")
    with_prior = latest_versions(changes).join(prior_df, BY_ID, "left")
    if not (
        order_by := [name for name in order_columns(changes) if name in stored.columns]
    ):
        return with_prior
    change_order = ", ".join(order_by)
    prior_order = ", ".join(f"prior.{name}" for name in order_by)
    return with_prior.filter(
        f"prior.seq IS NULL OR struct({change_order}) > struct({prior_order})"
    )


def with_arrival_clock(changes: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add `clock`, the running maximum of `arrived_at` in `seq` order, including the current change."""
    with_clock = OrderedGroups(changes, [], ["seq"], n_rows).annotate(
        changes, clock=RunningMax("arrived_at")
    )
    return with_clock.selectExpr(*changes.columns, "clock")


def is_redelivery() -> Column:
    """Check whether a change equals its `prior` in every transaction column; null equals null, NaN equals NaN."""
    unchanged_sql = " AND ".join(f"{name} <=> prior.{name}" for name in CONTENT_COLUMNS)
    return F.expr(f"prior IS NOT NULL AND {unchanged_sql}")


def current_versions(changes: DataFrame) -> DataFrame:
    """Return the latest version of each transaction, with its `seq` and number of distinct changes."""
    latest = latest_per_key(
        changes.select(*TRANSACTION_COLUMNS, "seq"), BY_ID, n_rows=F.count("*")
    )
    # Duplicates are rare, so subtracting them is cheaper than a distinct count per id.
    duplicates = changes.groupBy(*BY_ID, "seq").count().filter("count > 1")
    with_counts = latest.join(
        duplicates.groupBy(*BY_ID).agg(F.expr("sum(count - 1) AS n_copies")),
        BY_ID,
        "left",
    )
    return with_counts.selectExpr(
        *TRANSACTION_COLUMNS, "seq", "n_rows - coalesce(n_copies, 0) AS n_changes"
    )


def prior_versions(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the source and values of the version that each change replaces."""
    select_exprs = [
        "transaction_id",
        "product_category",
        "date(transaction_date) AS day",
        "total_amount",
    ]
    return with_prior_version(
        changes.selectExpr("seq", *select_exprs), stored.selectExpr(*select_exprs)
    ).selectExpr(
        "seq",
        "transaction_id",
        "CASE WHEN prior IS NULL THEN 'none' WHEN prior.seq IS NULL THEN 'stored' ELSE 'changes' END AS found_in",
        "prior.seq AS prev_seq",
        "prior.product_category AS prev_category",
        "prior.day AS prev_date",
        "prior.total_amount AS prev_amount",
    )


def signed_postings(sales: DataFrame) -> DataFrame:
    """Expand each sale into a 'retract' of its `prior` amount, if any, and an 'add' of the new amount."""
    postings = sales.selectExpr(
        "seq",
        "transaction_id",
        """inline(array(
            struct(if(prior IS NULL, NULL, 'retract') AS kind, prior.transaction_date, prior.category,
                   0d - prior.amount AS delta),
            struct('add' AS kind, transaction_date, category, amount AS delta)))""",
    )
    return postings.filter("kind IS NOT NULL").select(
        "seq", "kind", "transaction_id", "transaction_date", "category", "delta"
    )


def version_history(changes: DataFrame) -> DataFrame:
    """Return every version of each transaction with its validity interval (SCD Type 2).

    Unchanged redeliveries don't create a new version; they are counted in `n_deliveries`.
    """
    groups = OrderedGroups(changes, BY_ID, ["seq"])
    deliveries = groups.distinct(
        changes,
        prior=Lag(*CONTENT_COLUMNS),
        place=RowNumber(),
        n_changes=GroupAggregate(F.sum, F.lit(1)),
    )
    versions = groups.annotate(
        deliveries.filter(~is_redelivery()),
        version_no=RowNumber(),
        successor=Lead("seq", "arrived_at", "place"),
    )
    return versions.selectExpr(
        *TRANSACTION_COLUMNS,
        "int(version_no) AS version_no",
        "seq AS from_seq",
        "successor.seq AS to_seq",
        "arrived_at AS valid_from",
        "successor.arrived_at AS valid_to",
        "coalesce(successor.place, n_changes + 1) - place AS n_deliveries",
    )
