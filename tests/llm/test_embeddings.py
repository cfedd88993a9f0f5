import math

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import create_documents_df, compute_component_ids
from tillbook.llm.embeddings import group_similar_embeddings
from tillbook.operators.skew import BROADCAST_BYTES_SETTING

VECTOR_DDL = "vec_id long, embedding array<double>, label int"


def compute_expected_groups(rows: list[tuple], min_cosine: float) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    group_ids = compute_component_ids(
        len(rows), np.argwhere(adjacency).tolist(), ids.tolist()
    )
    return [
        (vec_id, degree, group_id, vec_id == group_id)
        for vec_id, degree, group_id in zip(
            ids.tolist(), adjacency.sum(axis=1).tolist(), group_ids
        )
    ]


def generate_vectors(dimensions: int) -> list[tuple]:
    """Generate vector pairs on both sides of the threshold, a dense near-duplicate cluster, and exact duplicates."""
    rng = np.random.default_rng(dimensions)
    base = rng.normal(size=(400, dimensions))
    cluster = base[0] + 0.13 * rng.normal(size=(500, dimensions))
    vectors = np.vstack(
        [
            base,
            3 * (base + 0.2 * rng.normal(size=base.shape)),
            cluster,
            [cluster[0]] * 100,
            base[:20],
        ]
    )
    labels = [n % 2 for n in range(800)] + [0] * 600 + [5] * 20
    return list(
        zip(
            rng.permutation(len(vectors)).tolist(),
            vectors.astype(np.float32).tolist(),
            labels,
        )
    )


def _assert_groups_match_reference(
    spark, folder, dimensions, cell_rows, min_cosine, kind
):
    spark.conf.set(BROADCAST_BYTES_SETTING, -1 if dimensions == 8 else 1 << 20)
    rows = generate_vectors(dimensions)
    groups_df = group_similar_embeddings(
        create_documents_df(spark, rows, VECTOR_DDL.replace("double", kind)),
        min_cosine,
        cell_rows,
    )
    assert_same_rows(
        collect_sorted_tuples(groups_df), compute_expected_groups(rows, min_cosine)
    )


@pytest.mark.parametrize(
    "dimensions, cell_rows, min_cosine, kind",
    [
        (64, 8192, 0.98, "float"),
        (64, 200, 0.98, "double"),
        (4, 150, 0.98, "float"),
        (8, 300, 0.7, "double"),
    ],
)
def test_links_and_groups_match_brute_force(
    all_cases_at_once, dimensions, cell_rows, min_cosine, kind
):
    all_cases_at_once(_assert_groups_match_reference)


def test_clusters_with_dense_core_and_outliers_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=32)
    centres = np.repeat(
        [centre, centre + 0.25 * rng.normal(size=32), centre], [700, 300, 100], axis=0
    )
    vectors = centres + rng.choice(
        [0.02, 0.05, 0.1, 0.2], (len(centres), 1)
    ) * rng.normal(size=centres.shape)
    rows = list(zip(range(1100), vectors.tolist(), [0] * 1000 + [1] * 100))
    rows += [(2000 + vec_id, *rest) for vec_id, *rest in rows[::9]]
    groups_df = group_similar_embeddings(
        create_documents_df(spark, rows, VECTOR_DDL), cell_rows=200
    )
    assert_same_rows(
        collect_sorted_tuples(groups_df), compute_expected_groups(rows, 0.98)
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0, 0.0], 1),
        (None, [-1.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (2, [1e300, 0.0], 1),
        (3, [1e-300, 0.0], 1),
        (None, [1.0, 0.0], 1),
        *[(4, [0.0, 2.0], 1)] * 2,
    ]
    expected += [
        (2, 2, 2, True),
        (3, 2, 2, False),
        (None, 2, 2, False),
        *[(4, 1, 4, True)] * 2,
    ]
    assert_same_rows(
        collect_sorted_tuples(
            group_similar_embeddings(create_documents_df(spark, rows, VECTOR_DDL))
        ),
        expected,
    )


@pytest.mark.parametrize("min_cosine, n_links", [(0.6, 1), (math.nextafter(0.6, 1), 0)])
def test_cosine_threshold_is_inclusive(spark, min_cosine, n_links):
    vectors_df = create_documents_df(
        spark, [(1, [3.0, 4.0], 1), (2, [1.0, 0.0], 1)], VECTOR_DDL
    )
    assert (
        collect_sorted_tuples(
            group_similar_embeddings(vectors_df, min_cosine).select("n_links")
        )
        == [(n_links,)] * 2
    )


def test_empty_input_returns_empty_output(spark):
    assert group_similar_embeddings(
        create_documents_df(spark, [], VECTOR_DDL)
    ).isEmpty()
