"""Restatements of previously reported sales caused by corrections and late-arriving records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import month_number
from tillbook.functions.money import (
    balance_amount,
    sales_amount,
    sum_balances,
    sum_where,
    round_to_cents,
)
from tillbook.operators.ordered import OrderedGroups, GroupAggregate
from tillbook.operators.ranking import latest_per_key
from tillbook.operators.totals import MONTH, to_balance_deltas, with_year_and_month
from tillbook.operators.versions import (
    BY_ID,
    CONTENT_COLUMNS,
    to_sales,
    to_booked_sales,
    is_redelivery,
    with_arrival_clock,
    with_prior_version,
)
from tillbook.session import truncate_lineage


def compute_monthly_totals_by_report_date(changes: DataFrame) -> DataFrame:
    """Compute monthly totals as of the end of each day on which a change arrived."""
    sales = with_year_and_month(
        to_sales(
            changes, "seq", "transaction_id", F.expr("date(arrived_at) AS report_date")
        )
    )
    # Only the latest row per ID and day is needed, so the number of days bounds the window partitions.
    daily_latest = latest_per_key(
        sales.drop("transaction_date", "category"), [*BY_ID, "report_date"]
    )
    id_window = Window.partitionBy(*BY_ID).orderBy("report_date")
    effective_versions = (
        daily_latest.withColumn("highest_seq", F.max("seq").over(id_window))
        .filter("seq = highest_seq")
        .withColumn("prior", F.lag(F.struct(*MONTH.key, "amount")).over(id_window))
    )
    deltas = to_balance_deltas(effective_versions, MONTH.key, "report_date")

    # Include each month on every report date, starting from the day its first change arrived.
    report_dates = sales.agg(F.collect_set("report_date")).scalar()
    date_spine = (
        sales.groupBy(*MONTH.key)
        .agg(F.min("report_date").alias("known_since"))
        .withColumn("report_dates", report_dates)
        .selectExpr(
            *MONTH.key,
            "explode(filter(report_dates, day -> day >= known_since)) AS report_date",
        )
    )
    daily_deltas = (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*MONTH.key, "report_date")
        .agg(
            sum_balances().alias("balance"),
            F.sum("n_transactions").alias("n_transactions"),
        )
    )
    running_window = Window.partitionBy(*MONTH.key).orderBy("report_date")
    running_totals = daily_deltas.withColumns(
        {
            "balance": sum_balances(over=running_window),
            "n_transactions": F.sum("n_transactions").over(running_window),
        }
    )
    totals = running_totals.select(
        "report_date",
        *MONTH.key,
        balance_amount().alias("total_sales"),
        "n_transactions",
    )
    return totals.fillna(0, ["total_sales", "n_transactions"])


def compute_restatements_after_close(
    changes: DataFrame, stored: DataFrame
) -> DataFrame:
    """Compute sales as of month-end close, final sales and their difference per month and category.

    The `stored` transactions are visible at every close; a change is visible from its arrival month onward.
    """
    incoming_sales = to_sales(
        changes, "seq", "transaction_id", month_number("arrived_at").alias("known_from")
    )
    # A version superseded within its arrival month is never visible at a close.
    versions = latest_per_key(incoming_sales, [*BY_ID, "known_from"]).unionByName(
        to_booked_sales(stored, "transaction_id"), allowMissingColumns=True
    )
    newer_window = (
        Window.partitionBy(*BY_ID)
        .orderBy(F.desc_nulls_last("seq"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    contributions = versions.withColumns(
        {
            "replaced_from": F.min("known_from").over(newer_window),
            "own_month": month_number("transaction_date"),
        }
    ).selectExpr(
        "transaction_date",
        "category",
        "if(known_from > own_month OR replaced_from <= own_month, 0d, amount) AS closed",
        "if(replaced_from IS NULL, amount, 0d) AS final",
    )
    placeholder_rows = incoming_sales.selectExpr(
        "transaction_date", "category", "0d AS closed", "0d AS final"
    )
    return (
        with_year_and_month(contributions.union(placeholder_rows))
        .groupBy(*MONTH.key, "category")
        .agg(
            round_to_cents(F.sum("closed")).alias("closed_sales"),
            round_to_cents(F.sum("final")).alias("final_sales"),
            round_to_cents(F.expr("sum(final - closed)")).alias("restated_by"),
        )
    )


def compute_overcount_by_category(changes: DataFrame) -> DataFrame:
    """Compute each category's sales overcount from summing all delivered records instead of current versions.

    The excess is `recounted_sales` if the transaction is still in the category, and `moved_away_sales` otherwise.
    """
    sales = to_sales(changes, "seq", "transaction_id").drop("transaction_date")
    groups = OrderedGroups(sales, BY_ID, ["seq"])
    versions = groups.distinct(
        sales, current=GroupAggregate(F.max, F.struct("seq", "category"))
    )
    is_current = F.expr("seq = current.seq")
    is_same_category = F.expr("category = current.category")
    return versions.groupBy("category").agg(
        F.count("*").alias("n_delivered"),
        F.sum("amount").alias("delivered_sales"),
        F.count_if(is_current).alias("n_current"),
        sum_where(is_current, "amount").alias("current_sales"),
        sum_where(is_same_category & ~is_current, "amount").alias("recounted_sales"),
        sum_where(~is_same_category, "amount").alias("moved_away_sales"),
    )


def summarize_daily_change_types(changes: DataFrame) -> DataFrame:
    """Count changes and sum their net effect on sales by arrival date and change type."""
    sales_delta = sales_amount() - sales_amount("prior.total_amount")
    change_type = (
        F.when(F.col("prior").isNull(), "new")
        .when(is_redelivery(), "redelivered")
        .when(
            F.expr("date(transaction_date) != date(prior.transaction_date)"), "redated"
        )
        .when(F.expr("product_category != prior.product_category"), "recategorized")
        .when(sales_delta != 0, "amount_changed")
        .otherwise("edited")
    )
    return (
        with_prior_version(changes)
        .groupBy(F.expr("date(arrived_at) AS arrival_date"), change_type.alias("kind"))
        .agg(
            F.count("*").alias("n_changes"),
            round_to_cents(F.sum(sales_delta)).alias("net_sales_change"),
        )
    )


def count_corrections_by_column(changes: DataFrame) -> DataFrame:
    """Count corrections per changed column, including how many fill a null or set the value to null."""
    diff_structs = ", ".join(
        f"struct('{name}' AS column_name, {name} <=> prior.{name} AS is_same,"
        f" prior.{name} IS NULL AS was_null, {name} IS NULL AS is_null)"
        for name in CONTENT_COLUMNS
    )
    return (
        with_prior_version(changes.drop("arrived_at"))
        .filter("prior IS NOT NULL")
        .selectExpr(f"inline(array({diff_structs}))")
        .filter("NOT is_same")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_corrections"),
            F.count_if("was_null").alias("n_filled"),
            F.count_if("is_null").alias("n_blanked"),
        )
    )


def compute_overcount_by_state_ttl(
    changes: DataFrame, ttl_hours: Sequence[int]
) -> DataFrame:
    """Compute, for each state TTL, the permanent overcount from versions that would expire before being superseded."""
    sales = changes.select("seq", *BY_ID, "arrived_at", sales_amount().alias("amount"))
    versions = truncate_lineage(
        with_prior_version(sales).select("seq", "arrived_at", "prior")
    )
    is_expired = F.expr("clock - prior.arrived_at > make_dt_interval(0, memory_hours)")
    return (
        with_arrival_clock(versions)
        .filter("prior IS NOT NULL")
        .withColumn("memory_hours", F.explode(F.lit(sorted(set(ttl_hours)))))
        .groupBy("memory_hours")
        .agg(
            F.count("*").alias("n_replaced"),
            F.count_if(is_expired).alias("n_forgotten"),
            round_to_cents(sum_where(is_expired, "prior.amount")).alias(
                "overcounted_sales"
            ),
        )
    )
