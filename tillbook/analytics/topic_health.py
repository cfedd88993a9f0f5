"""Schema profiling, data quality and lateness metrics for messages that producers publish to the topic."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import day_of, month_of, seconds_between
from tillbook.functions.wire import CAMEL, WireFormat
from tillbook.operators.parsing import (
    select_accepted,
    explode_json_members,
    parse_messages,
)
from tillbook.operators.quantiles import exact_quantiles
from tillbook.operators.ranking import latest_per_key
from tillbook.operators.versions import BY_ID, to_sales


def profile_json_fields(
    messages: DataFrame, wire_format: WireFormat = CAMEL
) -> DataFrame:
    """Count messages by top-level JSON field and type, flagging whether each field is in the wire format's schema."""
    return (
        explode_json_members(messages)
        .groupBy("member_name", "json_type")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .withColumn(
            "in_schema", F.col("member_name").isin(*wire_format.members.values())
        )
    )


def compute_daily_quality_metrics(
    messages: DataFrame, wire_format: WireFormat = CAMEL
) -> DataFrame:
    """Count rejects, missing totals, key mismatches and messages with previously seen IDs per arrival date.

    A message whose key differs from its transaction ID may go to another partition and be consumed out of order.
    """
    parsed = parse_messages(messages, wire_format).selectExpr(
        "seq",
        "date(arrived_at) AS arrival_date",
        "if(reject_reason IS NULL, transaction_id, NULL) AS id",
        "total_absent",
        "NOT msg_key <=> transaction_id AS miskeyed",
    )
    # Aggregate to one row per ID and day, so the number of days bounds the window partitions below.
    daily_id_counts = parsed.groupBy("id", "arrival_date").agg(
        F.count("*").alias("n"),
        F.min("seq").alias("first_seq"),
        F.count_if("total_absent").alias("n_total_absent"),
        F.count_if("miskeyed").alias("n_miskeyed"),
    )
    is_first_day = F.col("first_seq") == F.min("first_seq").over(
        Window.partitionBy("id")
    )
    return (
        daily_id_counts.withColumn("n_new", is_first_day.cast("int"))
        .groupBy("arrival_date")
        .agg(
            F.expr("sum(n) AS n_messages"),
            F.expr("sum(if(id IS NULL, 0, n)) AS n_accepted"),
            F.expr("sum(if(id IS NULL, n, 0)) AS n_rejected"),
            F.expr("sum(if(id IS NULL, 0, n_total_absent)) AS n_total_absent"),
            F.expr("sum(if(id IS NULL, 0, n_miskeyed)) AS n_miskeyed"),
            F.expr("sum(if(id IS NULL, 0, n - n_new)) AS n_known_id"),
        )
    )


def find_order_dependent_transactions(
    messages: DataFrame, wire_format: WireFormat = CAMEL
) -> DataFrame:
    """Find transactions whose contribution to the totals depends on partition read order.

    A topic only guarantees ordering among messages with the same key, so the latest message for each key,
    or any message with a null key, could become the current version. A transaction is reported if these
    candidates differ in date, category or amount.
    """
    ordering_key = F.expr("struct(msg_key, if(msg_key IS NULL, seq, NULL)) AS lane")
    sales = to_sales(
        select_accepted(parse_messages(messages, wire_format), "msg_key"),
        "seq",
        *BY_ID,
        ordering_key
    )
    group_key = F.struct("transaction_date", "category")
    return (
        latest_per_key(sales, [*BY_ID, "lane"])
        .groupBy(*BY_ID)
        .agg(
            F.count("*").alias("n_contenders"),
            F.max_by("amount", "seq").alias("booked_amount"),
            F.min("amount").alias("lowest_amount"),
            F.max("amount").alias("highest_amount"),
            (F.min(group_key) != F.max(group_key)).alias("group_differs"),
        )
        .filter("group_differs OR lowest_amount < highest_amount")
    )


def compute_daily_lateness(records: DataFrame) -> DataFrame:
    """Compute exact lag quantiles and counts of future-dated and late records per arrival date, after deduplication."""
    lags = records.select(
        "seq",
        day_of("arrived_at").alias("arrival_date"),
        seconds_between("transaction_date", "arrived_at").alias("lag"),
        day_of("transaction_date").alias("sale_date"),
    )
    quantiles = {
        "p50_lag_seconds": Fraction(1, 2),
        "p99_lag_seconds": Fraction(99, 100),
        "max_lag_seconds": Fraction(1),
    }
    count_conditions = {
        "n_ahead": F.col("lag") < 0,
        "n_earlier_day": F.col("sale_date") < F.col("arrival_date"),
        "n_earlier_month": F.col("sale_date") < month_of("arrival_date"),
    }
    daily_metrics = exact_quantiles(
        lags, ["arrival_date"], "lag", quantiles, count_conditions, distinct_by="seq"
    )
    return daily_metrics.withColumnRenamed("n_rows", "n_records")
