"""Split ordered groups into runs of consecutive rows (gaps and islands), such as sessions or price periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ordered import OrderedGroups, Lag, RunningSum


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_col: str,
    break_condition: Column,
) -> DataFrame:
    """Add `run_no`, which starts at 1 in each group and increments wherever `break_condition` is true.

    `break_condition` can reference the previous row through the struct `previous`, which contains
    `lag_col` and is included in the output.
    """
    groups = OrderedGroups(df, keys, order_by)
    with_previous = groups.annotate(df, previous=Lag(lag_col))
    is_run_start = (F.col("previous").isNull() | break_condition).cast("int")
    return groups.annotate(with_previous, run_no=RunningSum(is_run_start)).select(
        *df.columns, "previous", "run_no"
    )
