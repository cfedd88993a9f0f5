"""Wall-clock arithmetic on TIMESTAMP_NTZ columns.

Several of Spark's date functions convert these values through the session time zone, which shifts
times that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(timestamp_col: str) -> Column:
    return F.expr(f"date({timestamp_col})")


def month_of(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(date({timestamp_col}), 'month')")


def month_number(timestamp_col: str) -> Column:
    """Return a month index counted from year 0, for computing differences in calendar months."""
    return F.expr(f"year({timestamp_col}) * 12 + month({timestamp_col})")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time in fractional seconds; negative if `end_col` precedes `start_col`."""
    return F.expr(f"double(cast({end_col} - {start_col} AS decimal(20, 6)))")


def window_start(timestamp_col: str, minutes: int) -> Column:
    """Return the start of the timestamp's tumbling window of length `minutes`, aligned to midnight."""
    start_minute_sql = f"int((hour({timestamp_col}) * 60 + minute({timestamp_col})) div {minutes} * {minutes})"
    return F.expr(
        f"cast(date({timestamp_col}) AS timestamp_ntz) + make_dt_interval(0, 0, {start_minute_sql})"
    )
