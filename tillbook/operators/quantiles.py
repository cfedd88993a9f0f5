"""Exact quantiles for groups of any size, computed with a distributed sort."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ordered import OrderedGroups, GroupAggregate, RunningSum


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    count_conditions: Mapping[str, Column] | None = None,
    distinct_by: str | None = None,
) -> DataFrame:
    """Return one row per group with its row count `n_rows` and one column per quantile.

    Uses the nearest-rank method: quantile q of n ascending values is the one at 1-based rank
    ceil(q * n). Each entry in `count_conditions` adds a column counting the group's matching rows.
    If `distinct_by` is set, rows that share a value in that column are duplicates and count once.
    """
    count_conditions = count_conditions or {}
    if distinct_by:
        groups = OrderedGroups(df, keys, [value_col, distinct_by])
        weighted = groups.distinct(df).withColumns(
            {
                "_weight": F.lit(1),
                **{
                    name: condition.cast("int")
                    for name, condition in count_conditions.items()
                },
            }
        )
    else:
        # Equal values can't be split across slices, so pre-aggregate them before the sort.
        groups = OrderedGroups(df, keys, [value_col])
        weighted = df.groupBy(*keys, value_col).agg(
            F.count("*").alias("_weight"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    ranked = groups.annotate(
        weighted, _place=RunningSum("_weight"), _size=GroupAggregate(F.sum, "_weight")
    )
    return ranked.groupBy(*keys).agg(
        F.sum("_weight").alias("n_rows"),
        *(F.sum(name).alias(name) for name in count_conditions),
        *(
            F.expr(
                f"min({value_col}) FILTER (WHERE _place * {q.denominator} >= _size * {q.numerator}) AS {name}"
            )
            for name, q in quantiles.items()
        ),
    )
