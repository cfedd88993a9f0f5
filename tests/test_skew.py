"""Skew-aware operators must distribute hot keys across tasks and match the results of native windows and joins."""

import math
import random
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_tuples
from tests.shops import DST_GAP_TIME
from tillbook.operators.ordered import (
    Lead,
    OrderedGroups,
    GroupAggregate,
    Lag,
    RowNumber,
    RunningMax,
    RunningSum,
)
from tillbook.operators.quantiles import exact_quantiles
from tillbook.operators.skew import BROADCAST_BYTES_SETTING, LookupTable, prune_to_keys

DDL = "key string, at timestamp_ntz, name string, value bigint"
N_ROWS = 6000


@pytest.fixture(scope="module")
def skewed():
    """Generate rows where about half share one hot key and a sixth have a null key."""
    rng = random.Random(1)
    return [
        (
            rng.choice(
                [
                    "hot",
                    "hot",
                    "hot",
                    None,
                    f"k{rng.randrange(300)}",
                    f"k{rng.randrange(300)}",
                ]
            ),
            DST_GAP_TIME
            + timedelta(microseconds=rng.randrange(-200, 200) * 60_000_001),
            rng.choice(['"', "\\'", "${spark.master}", "ｚ", "🌿"]) + str(i),
            rng.choice([7, rng.randrange(-1000, 1000)]),
        )
        for i in range(N_ROWS)
    ]


def max_partition_size(df) -> int:
    return max(
        n
        for _, n in collect_sorted_tuples(
            df.groupBy(F.spark_partition_id()).agg(F.count(F.hash("*") > 0))
        )
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_skew_aware_windows_match_native_windows(frame, skewed, keys):
    df = frame(skewed, DDL)
    window = Window.partitionBy(*keys).orderBy("at", "name")
    pairs = {
        "before": (Lag("value"), F.lag(F.struct("value")).over(window)),
        "after": (Lead("value"), F.lead(F.struct("value")).over(window)),
        "so_far": (RunningSum("value"), F.sum("value").over(window)),
        "highest": (RunningMax("value"), F.max("value").over(window)),
        "place": (RowNumber(), F.row_number().over(window)),
        "in_all": (
            GroupAggregate(F.sum, "value"),
            F.sum("value").over(Window.partitionBy(*keys)),
        ),
    }
    actual_df = OrderedGroups(df, keys, ["at", "name"]).annotate(
        df, **{name: pairs[name][0] for name in pairs}
    )
    expected_df = df.withColumns({name: pairs[name][1] for name in pairs})
    assert collect_sorted_tuples(
        actual_df.select(*expected_df.columns)
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("n_floods", [0, N_ROWS])
def test_distinct_deduplicates_before_applying_windows(frame, skewed, n_floods):
    df = frame(skewed + skewed[::9] + skewed[:1] * n_floods, DDL)
    window = Window.partitionBy("key").orderBy("name")
    expected_df = frame(skewed, DDL).select(
        "*", F.lag(F.struct("name")).over(window), F.row_number().over(window)
    )
    actual_df = OrderedGroups(df, ["key"], ["name"]).distinct(
        df, before=Lag("name"), place=RowNumber()
    )
    assert collect_sorted_tuples(
        actual_df.select(*df.columns, "before", "place")
    ) == collect_sorted_tuples(expected_df)


def test_hot_group_is_split_across_partitions(frame, skewed, setting):
    setting("spark.sql.adaptive.enabled", "false")
    df = frame(skewed, DDL)
    numbered_df = (
        OrderedGroups(df, ["key"], ["name"])
        .annotate(df, place=RowNumber())
        .filter("place > 0")
    )
    assert max_partition_size(numbered_df) < N_ROWS / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_lookup_matches_native_join(frame, skewed, setting, how, broadcast_bytes):
    setting(BROADCAST_BYTES_SETTING, broadcast_bytes)
    df = frame(skewed, DDL)
    lookup_df = frame(
        [("hot", 1), ("hot", 2), ("k7", 3), ("unseen", 4), (None, 5)],
        "key string, found int",
    )
    assert collect_sorted_tuples(
        LookupTable(lookup_df, ["key"]).join_to(df, how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_lookup_too_large_to_broadcast_splits_hot_key_across_partitions(
    frame, skewed, setting
):
    setting(BROADCAST_BYTES_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", "false")
    df = frame(skewed, DDL)
    assert (
        max_partition_size(LookupTable(df.groupBy("key").count(), ["key"]).join_to(df))
        < N_ROWS / 3
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_pruning_keeps_rows_with_matching_keys(frame, skewed, setting, broadcast_bytes):
    setting(BROADCAST_BYTES_SETTING, broadcast_bytes)
    df = frame(skewed, DDL)
    keys_df = frame([("k1",), ("k1",), ("k2",)], "key string")
    assert collect_sorted_tuples(
        prune_to_keys(df, keys_df, ["key"], 3)
    ) == collect_sorted_tuples(df.filter("key IN ('k1', 'k2')"))


def test_quantiles_are_exact(frame, skewed):
    quantiles = {
        "low": Fraction(1, 4),
        "middle": Fraction(1, 2),
        "high": Fraction(99, 100),
        "top": Fraction(1),
    }
    for key, n_rows, *actual in collect_sorted_tuples(
        exact_quantiles(frame(skewed, DDL), ["key"], "value", quantiles)
    ):
        values = sorted(row[-1] for row in skewed if row[0] == key)
        assert (n_rows, actual) == (
            len(values),
            [values[math.ceil(q * len(values)) - 1] for q in quantiles.values()],
        )
