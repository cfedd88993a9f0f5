import math
import random
from collections import Counter

import pytest

from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import create_documents_df, make_edge_case_documents
from tillbook.llm.mixing import SourceMix, mix_sources, word_count
from tillbook.operators.skew import BROADCAST_BYTES_SETTING

SIZES_DDL = "doc_id long, source string, size long"


def compute_expected_targets(sizes: dict, weights: dict, max_rate: float = 3) -> dict:
    targets, budget, uncapped = {}, sum(sizes.values()), set(sizes)
    while True:
        shares = {
            source: budget * weights[source] / sum(weights[name] for name in uncapped)
            for source in uncapped
        }
        over_cap = {
            source for source in uncapped if shares[source] > max_rate * sizes[source]
        }
        if not over_cap:
            return targets | shares
        targets |= {source: max_rate * sizes[source] for source in over_cap}
        budget, uncapped = (
            budget - sum(targets[source] for source in over_cap),
            uncapped - over_cap,
        )


def test_caps_targets_and_redistributes_excess(spark):
    sizes = {
        "": 0,
        "B": 10,
        "a": 9000,
        "b": 700,
        "z": 1500,
        "ｚ": 40,
        "🌿": 30_000,
        None: 2200,
    }
    sizes_df = spark.createDataFrame(
        [(i, *entry) for i, entry in enumerate(sizes.items())], SIZES_DDL
    )
    expected = compute_expected_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sizes)}
    )
    assert dict(
        collect_sorted_tuples(
            SourceMix(sizes_df, (1, 2, 3)).sources.select("source", "target")
        )
    ) == pytest.approx(expected)


def test_copy_count_is_floor_or_ceil_of_sampling_rate(spark, setting):
    setting(BROADCAST_BYTES_SETTING, -1)
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice("aaaaaabbcd"), rng.randint(1, 200))
        for doc_id in range(6000)
    ]
    sizes_df = spark.createDataFrame(rows, SIZES_DDL)
    mix = SourceMix(sizes_df, {"a": 1, "b": 1.5, "c": 9}, n_seeds=1)
    copies = Counter(row.doc_id for row in mix.repeat(sizes_df).collect())
    rates = dict(collect_sorted_tuples(mix.sources.select("source", "rate")))
    assert (rates["c"], rates["d"]) == (3, 0) and 0 < rates["a"] < 1 < rates["b"]
    for source, rate in rates.items():
        counts = [
            copies[doc_id] for doc_id, doc_source, _ in rows if doc_source == source
        ]
        assert set(counts) == {math.floor(rate), math.ceil(rate)}
        assert sum(counts) / len(counts) == pytest.approx(rate, abs=0.05)


def test_small_sources_approximate_targets_deterministically(spark):
    rng = random.Random(1)
    sizes_df = spark.createDataFrame(
        [(n, f"s{n % 9}", int(rng.lognormvariate(5, 1))) for n in range(450)], SIZES_DDL
    )
    mix = SourceMix(sizes_df, (1, 2, 3))
    sampled_sizes = dict(
        collect_sorted_tuples(mix.repeat(sizes_df).groupBy("source").sum("size"))
    )
    assert sampled_sizes == pytest.approx(
        dict(collect_sorted_tuples(mix.sources.select("source", "target"))), rel=0.06
    )
    assert collect_sorted_tuples(
        SourceMix(sizes_df.repartition(5), (1, 2, 3)).repeat(sizes_df.repartition(2))
    ) == collect_sorted_tuples(mix.repeat(sizes_df))


def test_word_count_splits_on_ascii_whitespace_only(spark):
    word_counts = collect_sorted_tuples(
        create_documents_df(spark, make_edge_case_documents()).select(
            "text", word_count()
        )
    )
    assert all(size == len((text or "").encode().split()) for text, size in word_counts)


def test_edge_case_rows_are_emitted_unchanged_within_max_rate(spark):
    docs = create_documents_df(spark, make_edge_case_documents())
    mixed_df = mix_sources(docs, (1, 2, 3))
    input_counts = Counter(collect_sorted_tuples(docs))
    output_counts = Counter(collect_sorted_tuples(mixed_df))
    assert mixed_df.columns == docs.columns and all(
        n <= 3 * input_counts[row] for row, n in output_counts.items()
    )
    assert {row[3] for row in output_counts} == {"web", "books", "", None}


@pytest.mark.parametrize("rows", [[], [(1, None, "en", "web"), (2, " ", "en", None)]])
def test_input_without_words_returns_empty_output(spark, rows):
    assert mix_sources(create_documents_df(spark, rows), (1, 2, 3)).isEmpty()
