"""Near-duplicate detection for embeddings using an exact metric range join.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius r. Pivots partition each label's vectors into
Voronoi cells. Two matching vectors are both within r/2 of their midpoint, so by the triangle inequality the pivot
nearest that midpoint is at most r further from either vector than its own nearest pivot. Each vector is replicated
to every such cell, unless the bisector between the two pivots is more than r/2 away. Cells are then self-joined
independently, and a pair that appears in several cells is counted only in the first. Identical vectors are
deduplicated beforehand, and tasks emit only link counts and spanning forest edges.

Pivots cannot split a dense cluster of near-duplicates, but the same inequality avoids comparing them: all vectors
within half the threshold angle of the cluster's centroid match each other. Links within such a clique are counted by
aggregation, so its members only need to be compared with vectors outside it.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.cells import (
    TILE_KEY,
    UnionFind,
    partition_into_tiles,
    assign_component_ids,
)
from tillbook.llm.tasks import map_groups
from tillbook.operators.skew import LookupTable
from tillbook.session import truncate_lineage

_MAX_PIVOTS = 256
_PIVOTS_PER_CELL_OF_ROWS = 16
# Pivots are pruned until the child cells hold at most this multiple of the parent cell's candidate pairs.
_MAX_PAIR_GROWTH = 1.5
# Minimum number of near-duplicates in a label's sample (about 1 in 250 of its vectors) to form a cluster.
_MIN_CLUSTER_SAMPLES = 4
# Bounds are widened by this tolerance so that rounding errors never exclude a vector from a cell.
_EPSILON = 1e-6
_PAIRS_PER_STEP = 1 << 20
_LINKS_SCHEMA = pa.schema(
    {"node": pa.string(), "root": pa.string(), "n_links": pa.int64()}
)


def group_similar_embeddings(
    vectors_df: DataFrame, min_cosine: float = 0.98, cell_rows: int = 8192
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each input row (`vec_id`, `embedding`, `label`). Two rows
    are linked if they have the same label and dimension and their double-precision cosine similarity is at least
    `min_cosine`. `component_id` is the smallest id in the component, and `kept` is true for the row with that id.

    A row has no links if its label is null or its vector is null, empty, all zeros or contains a null or non-finite
    value. Duplicate rows each produce an output row and are linked to each other. Rows with a null id can be linked,
    but are kept only if every id in their component is null. Empty input returns an empty result. Other columns are
    ignored. Each task holds at most about `cell_rows` vectors.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be between -1 and 1")
    is_float32 = vectors_df.select("embedding").dtypes[0][1] == "array<float>"
    rows = vectors_df.select(
        "vec_id",
        "label",
        F.col("embedding").cast("array<float>" if is_float32 else "array<double>"),
    )
    is_valid = """label IS NOT NULL AND exists(embedding, x -> x != 0)
                AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    content_key = "concat(hex(xxhash64(1, label, embedding)), ':', hex(xxhash64(2, label, embedding)))"
    rows = rows.selectExpr("*", f"if({is_valid}, {content_key}, NULL) AS node")
    nodes_df = truncate_lineage(
        rows.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.expr("to_json(first(struct(label, size(embedding) AS length))) AS cell"),
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )

    split_fn = partial(
        _split_by_pivots,
        radius=math.sqrt(2 - 2 * min_cosine) + _EPSILON,
        cell_rows=cell_rows,
    )
    tiles_df = partition_into_tiles(
        nodes_df.drop("first_id").withColumn("earlier", F.lit(b"")),
        split_fn,
        cell_rows,
        sample_rows=4 * _MAX_PIVOTS,
        first_split=lambda rows, sample, n_rows: split_fn(
            _assign_cliques(rows, sample, min_cosine), sample, n_rows
        ),
    )
    tile_links_df = map_groups(
        tiles_df, TILE_KEY, partial(_join_tile, min_cosine=min_cosine), _LINKS_SCHEMA
    )
    links_df = truncate_lineage(
        tile_links_df.unionByName(_compute_clique_links(tiles_df))
    )

    components_df = assign_component_ids(
        nodes_df,
        links_df.filter("node != root").selectExpr("node AS a", "root AS b").distinct(),
    )
    node_stats_df = components_df.join(
        links_df.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    joined_df = LookupTable(node_stats_df, ["node"]).join_to(
        rows.select("vec_id", "node"), "left"
    )
    return joined_df.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )


def _scale_vectors(rows: pa.Table) -> np.ndarray:
    """Return the vectors as doubles, each scaled by a power of two to avoid overflow without losing precision."""
    vectors = (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compute_cell_memberships(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> np.ndarray:
    """Return a boolean (vector, pivot) matrix marking the cells each vector must be replicated to."""
    sq_dists = np.maximum(2 - 2 * unit_vectors @ pivots.T, 0)
    min_sq_dists = sq_dists.min(axis=1, keepdims=True)
    pivot_dists = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[
        sq_dists.argmin(axis=1)
    ]
    within_triangle_bound = np.sqrt(sq_dists) <= np.sqrt(min_sq_dists) + radius
    return within_triangle_bound & (
        sq_dists - min_sq_dists <= radius * pivot_dists + _EPSILON
    )


def _choose_pivots(sample: np.ndarray, n_pivots: int, radius: float) -> np.ndarray:
    """Greedily select well-separated pivots from the sample, then prune them if their cells overlap too much."""
    pivot_indices = []
    is_candidate = np.ones(len(sample), bool)
    while len(pivot_indices) < n_pivots and is_candidate.any():
        pivot_indices.append(is_candidate.argmax())
        is_candidate &= 2 - 2 * sample @ sample[pivot_indices[-1]] > (2 * radius) ** 2
    while (
        _compute_cell_memberships(sample, sample[pivot_indices], radius).mean(axis=0)
        ** 2
    ).sum() > _MAX_PAIR_GROWTH:
        pivot_indices = pivot_indices[: len(pivot_indices) // 2]
    return sample[pivot_indices]


def _split_by_pivots(
    rows: pa.Table, sample: pa.Table, n_rows: int, radius: float, cell_rows: int
) -> Iterator[pa.Table]:
    """Yield each pivot cell's rows, appending to `earlier` a bitmask of the preceding cells that contain the row."""
    n_pivots = min(
        max(2, math.ceil(_PIVOTS_PER_CELL_OF_ROWS * n_rows / cell_rows)), _MAX_PIVOTS
    )
    pivots = _choose_pivots(_l2_normalize(_scale_vectors(sample)), n_pivots, radius)
    memberships = _compute_cell_memberships(
        _l2_normalize(_scale_vectors(rows)), pivots, radius
    )
    col_idx = rows.column_names.index("earlier")
    for cell in range(len(pivots)):
        members = rows.filter(memberships[:, cell])
        bitmasks = np.packbits(
            np.pad(memberships[memberships[:, cell], :cell], ((0, 0), (0, -cell % 64))),
            axis=1,
        )
        earlier_cells = [
            prefix + bits.tobytes()
            for prefix, bits in zip(members["earlier"].to_pylist(), bitmasks)
        ]
        yield members.set_column(
            col_idx,
            rows.field(col_idx),
            pa.array(earlier_cells, rows.field(col_idx).type),
        )


def _find_cluster_centroids(
    sample: np.ndarray, min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield the normalized centroid of each near-duplicate cluster in the sample, largest cluster first."""
    adjacency = sample @ sample.T >= min_cosine
    degrees = adjacency.sum(axis=1)
    while degrees.max() >= _MIN_CLUSTER_SAMPLES:
        cluster = np.flatnonzero(adjacency[degrees.argmax()])
        vector_sum = sample[cluster].sum(axis=0)
        if norm := np.linalg.norm(vector_sum):
            yield vector_sum / norm
        degrees -= adjacency[:, cluster].sum(axis=1)
        adjacency[:, cluster] = False


def _assign_cliques(rows: pa.Table, sample: pa.Table, min_cosine: float) -> pa.Table:
    """Set `clique` to a cluster centroid's hash for rows within half the threshold angle of that centroid."""
    unit_vectors = _l2_normalize(_scale_vectors(rows))
    clique_ids = np.full(len(rows), -1)
    cell_key = rows["cell"][0].as_py().encode()
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2)
    for centroid in _find_cluster_centroids(
        _l2_normalize(_scale_vectors(sample)), min_cosine
    ):
        in_clique = (unit_vectors @ centroid >= half_angle_cosine + _EPSILON) & (
            clique_ids < 0
        )
        clique_ids[in_clique] = (
            xxhash.xxh64_intdigest(cell_key + centroid.tobytes()) >> 1
        )
    col_idx = rows.column_names.index("clique")
    return rows.set_column(
        col_idx, rows.field(col_idx), pa.array(clique_ids, mask=clique_ids < 0)
    )


def _compute_clique_links(tiles_df: DataFrame) -> DataFrame:
    """Return each clique member's intra-clique link count, with the clique's smallest node as its root."""
    members_df = (
        tiles_df.filter("clique IS NOT NULL")
        .select("clique", "node", "copies")
        .distinct()
    )
    cliques_df = members_df.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n_rows")
    )
    return (
        LookupTable(cliques_df, ["clique"])
        .join_to(members_df)
        .selectExpr("node", "root", "n_rows - copies AS n_links")
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Run the similarity join on one tile and return each linked vector's component root and link count.

    Pairs that share a clique or an earlier cell are excluded, as they are counted elsewhere.
    """
    tile = tile.sort_by(
        [(name, "ascending") for name in ("chunk", "clique", "earlier")]
    )
    vectors = _scale_vectors(tile)
    copies = tile["copies"].to_numpy()
    chunks = tile["chunk"].to_numpy()
    unit_vectors = _l2_normalize(vectors)
    clique_ids = pc.coalesce(
        tile["clique"], pa.array(-1 - np.arange(len(tile)))
    ).to_numpy()
    earlier_cells = np.frombuffer(
        b"".join(tile["earlier"].to_pylist()), np.uint64
    ).reshape(len(tile), -1)
    left_indices, right_indices = (
        np.flatnonzero(chunks == tile[side][0].as_py())
        for side in ("low_chunk", "high_chunk")
    )

    union_find = UnionFind(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    batch_size = max(1, _PAIRS_PER_STEP // len(tile))
    for rows in (
        left_indices[start : start + batch_size]
        for start in range(0, len(left_indices), batch_size)
    ):
        # Skip vectors that share an earlier cell or a clique with every row in this batch.
        skip = (
            earlier_cells[right_indices] & np.bitwise_and.reduce(earlier_cells[rows])
        ).any(axis=1)
        skip |= (clique_ids[right_indices] == clique_ids[rows[0]]) & (
            clique_ids[right_indices] == clique_ids[rows[-1]]
        )
        columns = right_indices[(right_indices > rows[0]) & ~skip]
        cosines = unit_vectors[rows] @ unit_vectors.take(columns, axis=0).T
        matches = (cosines >= min_cosine - _EPSILON) & (rows[:, None] < columns)
        has_match = matches.any(axis=0)
        columns = columns[has_match]
        cosines = cosines.compress(has_match, axis=1)
        matches = matches.compress(has_match, axis=1)
        matches &= clique_ids[rows, None] != clique_ids[columns]
        for cell_bits in earlier_cells.T:
            matches &= cell_bits[rows, None] & cell_bits[columns] == 0
        borderline_pairs = np.argwhere(matches & (cosines < min_cosine + _EPSILON))
        for row, column in np.array_split(
            borderline_pairs.T, 1 + len(borderline_pairs) // len(tile), axis=1
        ):
            matches[row, column] = (
                _cosine_similarities(vectors[rows[row]], vectors[columns[column]])
                >= min_cosine
            )
        n_links[rows] += np.einsum("ij,j->i", matches, copies[columns])
        n_links[columns] += np.einsum("ij,i->j", matches, copies[rows])
        union_find.link_where(rows, columns, matches)

    linked = np.flatnonzero(n_links)
    nodes = tile["node"]
    return pa.table(
        [nodes.take(linked), nodes.take(union_find.roots[linked]), n_links[linked]],
        schema=_LINKS_SCHEMA,
    )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity directly, so a pair at the threshold gets the same result in any tile."""
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )
