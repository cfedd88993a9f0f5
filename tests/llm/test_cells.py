from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import compute_component_ids
from tillbook.llm.cells import TILE_KEY, UnionFind, partition_into_tiles


def build_skewed_cell_tiles(spark, n_points: int, clique_size: int) -> list[list[int]]:
    """Return the nodes in each tile of an unsplittable cell whose first `clique_size` nodes form a clique."""

    def mark_clique(rows, sample, n_rows):
        clique_ids = pa.array(
            np.full(len(rows), 7), mask=rows["node"].to_numpy() >= clique_size
        )
        return [
            rows.set_column(rows.column_names.index("clique"), "clique", clique_ids)
        ]

    points_df = spark.range(n_points).selectExpr("'crowd' AS cell", "id AS node")
    tiles_df = partition_into_tiles(
        points_df,
        lambda rows, sample, n_rows: [rows],
        tile_rows=100,
        sample_rows=20,
        first_split=mark_clique,
    )
    return [
        sorted(nodes)
        for *_, nodes in collect_sorted_tuples(
            tiles_df.groupBy(*TILE_KEY).agg({"node": "collect_list"})
        )
    ]


def test_unsplittable_cell_is_partitioned_into_bounded_tiles(spark):
    tiles = build_skewed_cell_tiles(spark, 300, 0)
    assert max(map(len, tiles)) < 130
    assert (
        len({pair for nodes in tiles for pair in combinations(nodes, 2)})
        == 300 * 299 // 2
    )


def test_clique_is_paired_with_all_other_points_without_replication(spark):
    tiles = build_skewed_cell_tiles(spark, 2040, 2000)
    assert max(map(len, tiles)) < 130
    assert sorted(node for nodes in tiles for node in nodes if node < 2000) == list(
        range(2000)
    )
    candidate_pairs = {pair for nodes in tiles for pair in combinations(nodes, 2)}
    assert candidate_pairs >= {(a, b) for b in range(2000, 2040) for a in range(b)}


def test_union_from_adjacency_matrix_matches_pairwise_unions():
    adjacency = np.random.default_rng(0).random((150, 200)) < 0.008
    rows = np.arange(150)
    columns = np.arange(100, 300)
    union_find = UnionFind(300)
    union_find.link_where(rows, columns, adjacency)
    edges = [(row, 100 + column) for row, column in np.argwhere(adjacency).tolist()]
    assert union_find.roots.tolist() == compute_component_ids(
        300, edges, list(range(300))
    )
