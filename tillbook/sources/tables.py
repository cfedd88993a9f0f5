"""Readers for the source Parquet tables. Each is a file or folder named `<name>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.folders import Folder
from tillbook.operators.totals import CATEGORY, DAY, MONTH, AggregationLevel
from tillbook.schemas import (
    CHANGE_DDL,
    MESSAGE_DDL,
    OFFSET_MESSAGE_DDL,
    TRANSACTION_DDL,
    TRANSACTION_TYPES,
)

OUTBOX_DDL = ", ".join(
    f"{name} {data_type}"
    for name, data_type in TRANSACTION_TYPES.items()
    if name != "total_amount"
)

TABLE_SCHEMAS = {
    "txn_messages": MESSAGE_DDL,
    "txn_messages_snake": MESSAGE_DDL,
    "txn_messages_partitioned": f"{OFFSET_MESSAGE_DDL}, fetched_at timestamp_ntz",
    "txn_changes": CHANGE_DDL,
    "txn_outbox": OUTBOX_DDL,
    "stored_transactions": TRANSACTION_DDL,
    "stored_documents": "doc_id string, document string",
    "stored_category_totals": "transaction_date date, category string, total_sales double",
    "stored_day_totals": "transaction_date date, total_sales double",
    "stored_month_totals": "sales_year int, sales_month int, total_sales double",
    "currency_rates": "rate_date date, currency string, usd_per_unit double",
}

# Minimum and maximum target size of the Parquet input per task.
MIN_TASK_BYTES = 256 << 10
MAX_TASK_BYTES = 128 << 20


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def get_table_size_bytes(spark: SparkSession, data_dir: str, table_name: str) -> int:
    return Folder(spark, get_table_path(data_dir, table_name)).size()


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for CPU-heavy work such as JSON parsing, which costs far more per row than a shuffle.

    Each row group is read by a single task, so a table with too few row groups to use the cores is repartitioned.
    """
    df = read_table(spark, data_dir, table_name)
    n_bytes = get_table_size_bytes(spark, data_dir, table_name)
    n_tasks = min(spark.sparkContext.defaultParallelism, n_bytes // MIN_TASK_BYTES)
    if n_tasks < 2 or n_bytes > n_tasks * MAX_TASK_BYTES:
        return df
    n_nonempty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(n_tasks) if 2 * n_nonempty_partitions <= n_tasks else df


def read_stored_totals(
    spark: SparkSession, data_dir: str
) -> dict[AggregationLevel, DataFrame]:
    return {
        CATEGORY: read_table(spark, data_dir, "stored_category_totals"),
        DAY: read_table(spark, data_dir, "stored_day_totals"),
        MONTH: read_table(spark, data_dir, "stored_month_totals").toDF(
            *MONTH.key, "total_sales"
        ),
    }
