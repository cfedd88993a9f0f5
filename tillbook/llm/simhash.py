"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and exact search in vantage-point trees.

Fingerprints are deduplicated first, so any number of copies becomes a single point. The upper levels of the trees
partition the distinct fingerprints into shards that overlap at their boundaries, and each task builds the subtree
for its shard. The search never shuffles the texts.
"""

from collections.abc import Iterator
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.cells import (
    TILE_KEY,
    UnionFind,
    partition_into_tiles,
    assign_component_ids,
)
from tillbook.llm.tasks import (
    map_groups,
    set_default_arrow_batch_size,
    ship_package,
    repartition_small_input,
)
from tillbook.llm.texts import to_keyed_rows, text_bytes
from tillbook.llm.vantage import VantagePointTree, build_trees
from tillbook.operators.skew import LookupTable
from tillbook.session import truncate_lineage

SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_ROWS = 50_000

_SAMPLE_ROWS = 2048
_SHINGLES_PER_STEP = (1 << 16) - 1
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the XXH64 hashes of the text's word shingles.

    ASCII letters are lowercased. A text shorter than `shingle_words` is one shingle, and one without words gives 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(digests) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def close_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return all distinct pairs `a` < `b` of `fingerprint` values within Hamming distance `max_distance`."""
    nodes_df = truncate_lineage(
        fingerprints_df.selectExpr("fingerprint AS node").dropna().distinct()
    )
    pairs_df = _find_close_pairs(
        nodes_df, max_distance, shard_rows, spanning=False
    ).distinct()
    return pairs_df.selectExpr("a", "b", "bit_count(a ^ b) AS distance")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. Rows with
    a null id are matched too, and a component with only null ids has a null `component_id`. Empty input gives empty
    output. Columns other than `doc_id` and `text` are ignored.
    """
    components_df = _assign_components(
        docs, shingle_words, max_distance, shard_rows, F.col("doc_id")
    )
    return components_df.selectExpr(
        "id AS doc_id", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `simhash_groups` component, preserving all columns.

    Null ids sort last, and a hash of the text breaks ties. Rows with the same id and text are deduplicated.
    """
    keyed_df = to_keyed_rows(docs)
    sort_key = F.expr("struct(doc_id IS NULL AS unnamed, doc_id, row_key)")
    components_df = _assign_components(
        keyed_df, shingle_words, max_distance, shard_rows, sort_key
    )
    keep_flags_df = components_df.groupBy("id.row_key").agg(
        F.expr("every(id = component_id) AS stays"), F.expr("count(*) AS n_rows")
    )
    duplicate_lookup = LookupTable(
        keep_flags_df.filter("NOT stays OR n_rows > 1").drop("n_rows"), ["row_key"]
    )
    flagged_df = duplicate_lookup.join_to(keyed_df.select("row_key", "row"), "left")
    deduplicated_df = flagged_df.filter("stays IS NULL")
    if not duplicate_lookup.table.filter("stays").isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.filter("stays").dropDuplicates(["row_key"])
        )
    return deduplicated_df.select("row.*")


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    shard_rows: int,
    id_col: Column,
) -> DataFrame:
    """Return each row's `id_col` as `id`, its fingerprint as `node`, and its component's minimum id as `component_id`."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    ship_package(docs.sparkSession)
    set_default_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    texts_df = repartition_small_input(docs.select(id_col.alias("id"), text_bytes()))
    fingerprints_df = truncate_lineage(
        texts_df.select("id", simhash_udf("text").alias("node"))
    )
    nodes_df = truncate_lineage(
        fingerprints_df.groupBy("node").agg(
            F.count("*").alias("copies"), F.min("id").alias("first_id")
        )
    )
    edges_df = truncate_lineage(
        _find_close_pairs(
            nodes_df.select("node"), max_distance, shard_rows, spanning=True
        ).distinct()
    )
    component_lookup = LookupTable(assign_component_ids(nodes_df, edges_df), ["node"])
    return component_lookup.join_to(fingerprints_df, "left").selectExpr(
        "id", "node", "coalesce(component_id, id) AS component_id"
    )


def _find_close_pairs(
    nodes_df: DataFrame, max_distance: int, shard_rows: int, spanning: bool
) -> DataFrame:
    """Find the close pairs in each shard. If `spanning`, return only enough edges to preserve its components."""
    trees = build_trees(max_distance)

    def get_tree(table: pa.Table) -> VantagePointTree:
        return trees[int(table["cell"][0].as_py().partition("/")[0])]

    def split_cell(
        table: pa.Table, sample: pa.Table, n_rows: int
    ) -> Iterator[pa.Table]:
        return map(
            table.take,
            get_tree(table).shards(
                _fingerprint_array(table),
                _fingerprint_array(sample),
                min(0.75, 0.6 * shard_rows / n_rows),
            ),
        )

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("chunk")
        points = _fingerprint_array(shard)
        low_chunk = shard["low_chunk"][0].as_py()
        high_chunk = shard["high_chunk"][0].as_py()
        n_left = (
            None
            if low_chunk == high_chunk
            else shard["chunk"].to_numpy().searchsorted(high_chunk)
        )
        if spanning:
            union_find = UnionFind(len(points))
            for left, right in get_tree(shard).connecting_pairs(points, n_left):
                union_find.link(left, right)
            non_root_idx = np.flatnonzero(union_find.roots != np.arange(len(points)))
            pairs = [(non_root_idx, union_find.roots[non_root_idx])]
        else:
            pairs = chain(
                [np.zeros((2, 0), np.int64)],
                get_tree(shard).close_pairs(points, n_left),
            )
        left, right = (
            points[np.concatenate(side)].view(np.int64) for side in zip(*pairs)
        )
        return pa.table(
            [np.minimum(left, right), np.maximum(left, right)], schema=_EDGE_SCHEMA
        )

    root_cells_df = nodes_df.select(
        F.explode(F.lit([str(i) for i in range(len(trees))])).alias("cell"), "node"
    )
    return map_groups(
        partition_into_tiles(root_cells_df, split_cell, shard_rows, _SAMPLE_ROWS),
        TILE_KEY,
        search_shard,
        _EDGE_SCHEMA,
    )


def _fingerprint_array(table: pa.Table) -> np.ndarray:
    return table["node"].to_numpy().view(np.uint64)
