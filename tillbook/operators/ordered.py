"""Skew-tolerant window functions for groups that may be too large for one task.

A standard window sends all rows of a key to one task, and a placeholder id, the shared guest
account or a single category can account for a third of the data. `OrderedGroups` range-partitions
such hot groups into slices and evaluates the window within each slice. Values carried across
slices come from a summary table with one row per slice, which is small enough to broadcast. Other
groups are not split, and the result does not depend on the slice boundaries.
"""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.skew import key_hash_sql, has_key_hash_in, sample_hot_groups
from tillbook.session import truncate_lineage


def with_monotonic_id(
    rows: DataFrame, order_by: Sequence[str], id_col: str
) -> DataFrame:
    """Add a unique id that increases with `order_by`. Ids have gaps, and only the gaps depend on partitioning."""
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_rows.withColumn(id_col, F.monotonically_increasing_id())


class WindowValue(ABC):
    """A window function that can be computed per slice and then merged."""

    # True if the first row in a set of duplicates gets the same value as it would after deduplication.
    ignores_copies = False

    def __init__(self, value: Column | str):
        self.value = value

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Evaluate the function within a single slice."""

    @abstractmethod
    def carried(self, sort_key: Column, slice_window: WindowSpec) -> Column:
        """Aggregate each slice and compute the value carried into it from the other slices."""

    def combine(self, within_col: str, carried_col: str) -> Column:
        return F.coalesce(within_col, carried_col)


class Lag(WindowValue):
    """A struct of the given columns from the previous row; null for the first row of a group."""

    ignores_copies = True

    def __init__(self, *columns: str):
        super().__init__(F.expr(f"struct({', '.join(columns)})"))

    def within(self, window):
        return F.lag(self.value).over(window)

    def carried(self, sort_key, slice_window):
        return F.lag(F.max_by(self.value, sort_key)).over(slice_window)


class Lead(WindowValue):
    """A struct of the given columns from the next row; null for the last row of a group."""

    def __init__(self, *columns: str):
        super().__init__(F.expr(f"struct({', '.join(columns)})"))

    def within(self, window):
        return F.lead(self.value).over(window)

    def carried(self, sort_key, slice_window):
        return F.lead(F.min_by(self.value, sort_key)).over(slice_window)


class RunningSum(WindowValue):
    """The cumulative sum of a non-null value, including the current row."""

    def within(self, window):
        return F.sum(self.value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def carried(self, sort_key, slice_window):
        return F.sum(F.sum(self.value)).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, within_col, carried_col):
        return F.expr(f"{within_col} + coalesce({carried_col}, 0)")


class RunningMax(WindowValue):
    """The maximum non-null value up to and including the current row."""

    ignores_copies = True

    def within(self, window):
        return F.max(self.value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def carried(self, sort_key, slice_window):
        return F.max(F.max(self.value)).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, within_col, carried_col):
        return F.greatest(within_col, carried_col)


class RowNumber(RunningSum):
    """The 1-based row number within the group."""

    def __init__(self):
        super().__init__(F.lit(1))


class GroupAggregate(WindowValue):
    """`F.sum`, `F.min` or `F.max` of a value over the entire group."""

    def __init__(self, aggregate, value: Column | str):
        super().__init__(value)
        self.aggregate = aggregate
        self.ignores_copies = aggregate is not F.sum

    def within(self, window):
        return self.aggregate(self.value).over(_whole(window))

    def carried(self, sort_key, slice_window):
        return self.aggregate(self.aggregate(self.value)).over(_whole(slice_window))

    def combine(self, within_col, carried_col):
        return F.coalesce(carried_col, within_col)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class OrderedGroups:
    """A window over `rows`, partitioned by `keys` and sorted ascending by `order_by`.

    With no keys, all rows form one group. The constructor samples `rows` to detect hot groups, and
    the methods accept that DataFrame or any derived from it. They keep a slice column in the output
    so that chained calls assign slices only once; select the required columns at the end.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        n_rows: int | None = None,
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._cuts = sample_hot_groups(rows, keys, order_by, n_rows)
        self._slice = f"_slice_{uuid.uuid4().hex[:6]}"
        self._position = F.struct(*order_by)
        self._has_carried = False
        self._window = Window.partitionBy(*keys, self._slice).orderBy(*order_by)

    def annotate(self, rows: DataFrame, **values: WindowValue) -> DataFrame:
        """Add one window column per keyword argument. Ties on the sort key are ordered arbitrarily."""
        rows = self._sliced(self._computed_once(rows))
        return self._with_carried(self._within_slices(rows, values), rows, values)

    def distinct(self, rows: DataFrame, **values: WindowValue) -> DataFrame:
        """Deduplicate on the group and sort keys, then `annotate`. Rows that tie must be exact duplicates."""
        if any(
            bound == next_bound
            for bounds in self._cuts.values()
            for bound, next_bound in pairwise(bounds)
        ):
            # Duplicates can't be split across slices, so drop heavily repeated rows before the shuffle.
            return self.annotate(
                rows.dropDuplicates([*self._keys, *self._order]), **values
            )
        if not all(value.ignores_copies for value in values.values()):
            return self.annotate(self.distinct(rows), **values)

        rows = self._sliced(rows)
        with_previous = self._within_slices(
            rows, {**values, "_before": Lag(*self._order)}
        )
        deduplicated = with_previous.filter(
            ~F.col("_before").eqNullSafe(self._position)
        ).drop("_before")
        return self._with_carried(deduplicated, rows, values)

    def _computed_once(self, rows: DataFrame) -> DataFrame:
        """Truncate lineage between chained steps. With hot groups, each reads its input twice, doubling the plan."""
        return (
            truncate_lineage(rows)
            if self._has_carried and self._slice in rows.columns
            else rows
        )

    def _within_slices(
        self, rows: DataFrame, values: Mapping[str, WindowValue]
    ) -> DataFrame:
        return rows.withColumns(
            {name: value.within(self._window) for name, value in values.items()}
        )

    def _with_carried(
        self, annotated: DataFrame, rows: DataFrame, values: Mapping[str, WindowValue]
    ) -> DataFrame:
        """Merge the per-slice results of hot groups with the values carried from the other slices of `rows`."""
        if not self._cuts or not values:
            return annotated
        self._has_carried = True
        slice_keys = [*self._keys, self._slice]
        slice_window = Window.partitionBy(*self._keys).orderBy(self._slice)
        # Safe to broadcast: one row per slice, and `sample_hot_groups` bounds the number of slices.
        carried = (
            rows.filter(self._is_hot())
            .groupBy(*slice_keys)
            .agg(
                *(
                    value.carried(self._position, slice_window).alias(name)
                    for name, value in values.items()
                )
            )
            .toDF(*(f"_carried_{name}" for name in [*slice_keys, *values]))
        )
        join_condition = F.expr(
            " AND ".join(f"{name} <=> _carried_{name}" for name in slice_keys)
        )
        return (
            annotated.join(F.broadcast(carried), join_condition, "left")
            .withColumns(
                {
                    name: value.combine(name, f"_carried_{name}")
                    for name, value in values.items()
                }
            )
            .drop(*carried.columns)
        )

    def _is_hot(self) -> Column:
        return has_key_hash_in(self._keys, list(self._cuts))

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add the slice id. In hot groups, this is the number of boundaries at or before the row."""
        if self._slice in rows.columns:
            return rows
        if not self._cuts:
            return rows.withColumn(self._slice, F.lit(0))

        search_key = F.expr(
            f"struct({', '.join([f'{key_hash_sql(self._keys)} AS _group', *self._order])})"
        )
        bounds_type = rows.select(F.array(search_key)).dtypes[0][1]
        bounds = [
            bound for key_hash in sorted(self._cuts) for bound in self._cuts[key_hash]
        ]
        # Without an intervening generator, Spark would re-parse the boundaries for every in-memory row.
        rows = rows.withColumn(
            "_point", F.explode(F.array(F.when(self._is_hot(), search_key)))
        )
        # Binary search unrolled into one projection per bit, since looping over an array would fall out of codegen.
        index_sql = "if(_point IS NULL, NULL, 0)"
        for bit in reversed(range(len(bounds).bit_length())):
            pivots_sql = f"from_json({_json_literal(bounds[(1 << bit) - 1 :: 2 << bit])}, '{bounds_type}')"
            rows = rows.withColumn(
                self._slice,
                F.expr(
                    f"{index_sql} * 2 + if(get({pivots_sql}, {index_sql}) <= _point, 1, 0)"
                ),
            )
            index_sql = self._slice
        return rows.drop("_point")


def _json_literal(value: object) -> str:
    """Return `value` as JSON in a SQL literal, escaping `'` (ends the literal) and `$` (variable substitution)."""
    return (
        "r'" + json.dumps(value).replace("'", r"\u0027").replace("$", r"\u0024") + "'"
    )
