"""Hot key detection and skew-tolerant joins."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.session import truncate_lineage

MIN_SLICE_ROWS_SETTING = "spark.tillbook.minSliceRows"
BROADCAST_BYTES_SETTING = "spark.tillbook.maxBroadcastBytes"

MAX_SLICES = 16_384
_SLICES_PER_PARTITION = 16
_SAMPLES_PER_SLICE = 16
_BROADCAST_ROW_OVERHEAD = 32


def key_hash_sql(keys: Sequence[str]) -> str:
    """Build SQL for a 64-bit hash of the key columns."""
    return f"xxhash64({', '.join(keys) or 0})"


def has_key_hash_in(keys: Sequence[str], key_hashes: Sequence[int]) -> Column:
    return F.expr(
        f"{key_hash_sql(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes)})"
    )


def sample_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    n_rows: int | None = None,
) -> dict[int, list[dict]]:
    """Map each hot group's key hash to the `order_by` boundaries that split it into even slices.

    A group is hot if it fills half an average shuffle partition. The sample size is fixed, and at
    most about `MAX_SLICES` boundaries are returned regardless of input size. Pass an approximate
    `n_rows` to avoid a count.
    """
    conf = df.sparkSession.conf
    n_rows = df.count() if n_rows is None else n_rows
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    n_slices = min(MAX_SLICES, _SLICES_PER_PARTITION * n_partitions)
    rows_per_slice = max(
        int(conf.get(MIN_SLICE_ROWS_SETTING, "1000")), -(-n_rows // n_slices)
    )
    hot_threshold = max(2 * rows_per_slice, n_rows // (2 * n_partitions))
    if n_rows < hot_threshold:
        return {}
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sort_keys = df.selectExpr(
        f"struct({', '.join([f'{key_hash_sql(keys)} AS _group', *order_by])}) AS point"
    )
    hot_groups = (
        sort_keys.sample(fraction=samples_per_slice / rows_per_slice, seed=0)
        .groupBy("point._group")
        .agg(F.expr("sort_array(collect_list(point)) AS points"))
        .filter(
            f"size(points) >= {hot_threshold * samples_per_slice // rows_per_slice}"
        )
        .selectExpr(
            "_group",
            f"""to_json(filter(points, (point, i) -> i > 0 AND i % {samples_per_slice} = 0),
                        map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))""",
        )
    )
    return {
        key_hash: json.loads(bounds_json)
        for key_hash, bounds_json in hot_groups.collect()
    }


def get_broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(128 << 20)))


class LookupTable:
    """A lookup table with few rows per key, for joining to DataFrames with skewed join keys.

    The table is materialized once and its size estimated. A small table is broadcast. Otherwise,
    hot keys are salted and the matching lookup rows are replicated for each salt.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = truncate_lineage(table)
        self._keys = list(keys)
        row_bytes_sql = f"octet_length(to_json(struct(*))) + {_BROADCAST_ROW_OVERHEAD}"
        self.n_rows, self._n_bytes = self.table.selectExpr(
            "count(*)", f"coalesce(sum({row_bytes_sql}), 0)"
        ).first()

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table; `how` is inner, left, left_semi or left_anti."""
        if self._n_bytes <= get_broadcast_limit(df):
            return df.join(F.broadcast(self.table), self._keys, how)
        hot_groups = sample_hot_groups(df, self._keys)
        if not hot_groups:
            return df.join(self.table, self._keys, how)
        n_salts = F.when(
            has_key_hash_in(self._keys, list(hot_groups)),
            1 + max(map(len, hot_groups.values())),
        ).otherwise(1)
        # Derive the salt from row values so that partitioning is deterministic across task retries.
        hashable_cols = (
            name
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
        salted = df.withColumn("_salt", F.pmod(F.hash(*hashable_cols), n_salts))
        replicated = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")


def prune_to_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], max_keys: int
) -> DataFrame:
    """Filter `df` to the keys in `keys_df`, which has at most `max_keys` rows.

    If the key hashes fit within the broadcast limit, only they are broadcast and `df` isn't shuffled.
    Hash collisions can cause rare false positives, so callers should match on the key afterwards.
    """
    if max_keys * _BROADCAST_ROW_OVERHEAD > get_broadcast_limit(df):
        return df.join(keys_df.select(*keys).distinct(), list(keys), "left_semi")
    key_hashes = F.broadcast(keys_df.selectExpr(f"{key_hash_sql(keys)} AS _wanted"))
    return df.join(key_hashes, F.expr(f"{key_hash_sql(keys)} = _wanted"), "left_semi")
