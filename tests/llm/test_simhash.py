import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    compute_component_ids,
)
from tillbook.llm.cells import UnionFind
from tillbook.llm.simhash import close_pairs, drop_near_duplicates, simhash_groups
from tillbook.llm.vantage import build_trees
from tillbook.operators.skew import BROADCAST_BYTES_SETTING


def compute_expected_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_fingerprints(n_base: int, n_clustered: int) -> np.ndarray:
    """Generate random fingerprints, each with a neighbour up to 6 bits away, plus a dense cluster around the first."""
    rng = random.Random(0)

    def flip_random_bits(point: int) -> int:
        return point ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))

    base_points = [rng.getrandbits(64) for _ in range(n_base)]
    return np.array(
        list(
            {
                *base_points,
                *map(flip_random_bits, base_points),
                *(flip_random_bits(base_points[0]) for _ in range(n_clustered)),
            }
        ),
        np.uint64,
    )


def compute_expected_pairs(
    points: np.ndarray, max_distance: int
) -> set[tuple[int, int]]:
    neighbours = (
        np.flatnonzero(np.bitwise_count(points[:b] ^ point) <= max_distance)
        for b, point in enumerate(points)
    )
    return {
        (a, b)
        for b, earlier_indices in enumerate(neighbours)
        for a in earlier_indices.tolist()
    }


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    rows = [(i, generate_text(rng, 60)) for i in range(100)]
    rows += [(100 + i, rows[7][1].upper()) for i in range(90)]
    mutated_words = generate_text(rng, 400).split()
    for i in range(80):
        mutated_words[rng.randrange(400)] = "changed"
        rows.append((300 - i, " ".join(mutated_words)))
    rows += [row[:2] for row in make_edge_case_documents()]
    fingerprints = [compute_expected_fingerprint(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return (
        rows,
        fingerprints,
        compute_component_ids(len(rows), edges, [doc_id for doc_id, _ in rows]),
    )


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 6])
def test_tree_close_pairs_match_brute_force(max_distance):
    points = generate_fingerprints(3000, 3000)
    batches = (
        batch
        for tree in build_trees(max_distance)
        for batch in tree.close_pairs(points)
    )
    assert {
        pair for a, b in batches for pair in zip(a.tolist(), b.tolist())
    } == compute_expected_pairs(points, max_distance)


@pytest.mark.parametrize("max_distance", [2, 4])
def test_connecting_pairs_preserve_components_with_fewer_edges(max_distance):
    points = generate_fingerprints(1000, 4000)
    edges = np.hstack(
        [
            batch
            for tree in build_trees(max_distance)
            for batch in tree.connecting_pairs(points)
        ]
    )
    all_pairs = np.array(list(compute_expected_pairs(points, max_distance))).T
    actual = UnionFind(len(points))
    expected = UnionFind(len(points))
    actual.link(*edges)
    expected.link(*all_pairs)
    assert actual.roots.tolist() == expected.roots.tolist()
    assert max_distance < 4 or edges.size < all_pairs.size / 10


def test_triangle_inequality_prunes_most_pairs():
    points = generate_fingerprints(10_000, 0)
    shards = [
        shard
        for tree in build_trees(4)
        for shard in tree.shards(points, points[::10], 0.02)
    ]
    assert sum(len(shard) ** 2 for shard in shards) < 0.25 * len(points) ** 2


def test_finds_all_pairs_across_shard_and_tile_boundaries(spark):
    points = generate_fingerprints(600, 700)
    signed_points = points.view(np.int64).tolist()
    actual_df = close_pairs(
        spark.createDataFrame(
            [(value,) for value in signed_points * 2], "fingerprint long"
        ),
        shard_rows=200,
    )
    expected = [
        sorted((signed_points[a], signed_points[b]))
        for a, b in compute_expected_pairs(points, 4)
    ]
    assert_same_rows(collect_sorted_tuples(actual_df.drop("distance")), expected)


@pytest.mark.parametrize("shard_rows, broadcast_bytes", [(50_000, 1 << 20), (60, -1)])
def test_groups_match_brute_force(spark, setting, corpus, shard_rows, broadcast_bytes):
    setting(BROADCAST_BYTES_SETTING, broadcast_bytes)
    rows, fingerprints, groups = corpus
    actual = collect_sorted_tuples(
        simhash_groups(create_documents_df(spark, rows), shard_rows=shard_rows)
    )
    expected = [
        (doc_id, fingerprint, group)
        for (doc_id, _), fingerprint, group in zip(rows, fingerprints, groups)
    ]
    assert_same_rows(
        [(doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual],
        expected,
    )
    assert (
        max(Counter(group for _, group in set(zip(fingerprints, groups))).values()) > 10
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark, corpus):
    rows, _, groups = corpus
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {row for row, group in zip(rows, groups) if row[0] == group}
    assert_same_rows(
        collect_sorted_tuples(deduplicated_df.select("doc_id", "text")), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(create_documents_df(spark, [])).isEmpty()
