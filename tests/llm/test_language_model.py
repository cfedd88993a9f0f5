import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import create_documents_df, make_edge_case_documents
from tillbook.llm.language_model import PitmanYor, score_documents
from tillbook.llm.parcels import Parcel, pack
from tillbook.llm.seating import (
    sample_approx_table_counts,
    sample_table_counts,
    table_count_weights,
)

END_TOKEN = b""
SHORT_CHAIN = PitmanYor(burn_in=1, n_samples=2)


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END_TOKEN]


def generate_markov_texts(n_texts: int, vocab_size: int = 300) -> list[tuple[int, str]]:
    """Generate synthetic texts in which half the words depend on the previous word."""
    rng, rows = random.Random(0), []
    for doc_id in range(n_texts):
        words = [0]
        for _ in range(40):
            words.append(
                (int(rng.paretovariate(0.6)) + rng.choice([0, 7 * words[-1]]))
                % vocab_size
            )
        rows.append((doc_id, " ".join(f"w{word}" for word in words[1:])))
    return rows


class ReferenceSampler:
    """Standard Chinese restaurant process Gibbs sampler that tracks each table and reseats one customer at a time."""

    def __init__(self, discount, strength, rng, parent=None, uniform=None):
        self.discount = discount
        self.strength = strength
        self.rng = rng
        self.parent = parent
        self.uniform = uniform
        self.tables = defaultdict(list)
        self.n_customers = 0
        self.n_tables = 0

    def odds(self, word):
        base_prob = self.parent.chance(word) if self.parent else self.uniform
        existing_table_weights = [size - self.discount for size in self.tables[word]]
        return [
            *existing_table_weights,
            (self.strength + self.discount * self.n_tables) * base_prob,
        ]

    def chance(self, word):
        return sum(self.odds(word)) / (self.strength + self.n_customers)

    def seat(self, word):
        sizes = self.tables[word]
        (table,) = self.rng.choices(range(len(sizes) + 1), self.odds(word))
        if table == len(sizes):
            sizes.append(0)
            self.n_tables += 1
            if self.parent:
                self.parent.seat(word)
        sizes[table] += 1
        self.n_customers += 1

    def unseat(self, word):
        sizes = self.tables[word]
        (table,) = self.rng.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        self.n_customers -= 1
        if not sizes[table]:
            del sizes[table]
            self.n_tables -= 1
            if self.parent:
                self.parent.unseat(word)


def compute_expected_scores(
    train_texts: list[str], eval_texts: list[str], model: PitmanYor
) -> list[float]:
    rng = random.Random(0)
    train_bigrams = [
        bigram
        for text in train_texts
        for bigram in pairwise([END_TOKEN, *tokens(text)])
    ]
    parent = ReferenceSampler(
        model.parent_discount,
        model.parent_strength,
        rng,
        uniform=1 / (len({w for _, w in train_bigrams}) + 1),
    )
    samplers = defaultdict(
        lambda: ReferenceSampler(model.discount, model.strength, rng, parent)
    )
    eval_bigrams = [list(pairwise([END_TOKEN, *tokens(text)])) for text in eval_texts]
    probs = Counter()
    for sweep in range(40):
        for context, word in train_bigrams:
            if sweep:
                samplers[context].unseat(word)
            samplers[context].seat(word)
        if sweep >= 20:
            probs.update(
                {
                    bigram: samplers[bigram[0]].chance(bigram[1]) / 20
                    for bigrams in eval_bigrams
                    for bigram in bigrams
                }
            )
    return [
        sum(math.log10(probs[bigram]) for bigram in bigrams) for bigrams in eval_bigrams
    ]


def test_sampled_table_counts_match_enumerated_distribution():
    discount, weight, seatings = 0.7, 1.9, [((), 1.0)]
    for _ in range(6):
        seatings = [((*sizes, 1), mass * weight) for sizes, mass in seatings] + [
            ((*sizes[:i], size + 1, *sizes[i + 1 :]), mass * (size - discount))
            for sizes, mass in seatings
            for i, size in enumerate(sizes)
        ]
    count_weights = np.bincount(
        [len(sizes) for sizes, _ in seatings], [mass for _, mass in seatings]
    )
    samples = sample_table_counts(
        np.full(100_000, 6), np.float64(weight), discount, np.random.default_rng(0)
    )
    assert np.bincount(samples) / len(samples) == pytest.approx(
        count_weights / count_weights.sum(), abs=0.005
    )


@pytest.mark.parametrize("discount", [0.3, 0.85])
@pytest.mark.parametrize("weight", [0.01, 5.0, 150.0, 600.0, 20_000.0])
def test_approx_table_counts_for_frequent_words_are_close_to_exact_distribution(
    discount, weight
):
    count_weights = table_count_weights(
        np.array([1000]), np.array([weight]), discount, 1000
    )[:, 0]
    counts = np.arange(1, 1001)
    mean = np.average(counts, weights=count_weights)
    std = math.sqrt(np.average((counts - mean) ** 2, weights=count_weights))
    samples = sample_approx_table_counts(
        np.full(5000, 1000), np.full(5000, weight), discount, np.random.default_rng(0)
    )
    assert abs(samples.mean() - mean) < 0.3 * std and samples.std() == pytest.approx(
        std, rel=0.2
    )


def test_serialization_round_trip_preserves_values_and_dtypes():
    arrays = [
        np.array([-1, 2**40]),
        np.arange(-1, 129),
        np.array([0.1]),
        np.array([True]),
        np.zeros(0, np.uint64),
    ]
    unpacked = Parcel("any", 0, 0, pack(*arrays)).open()
    assert [(array.dtype, array.tolist()) for array in unpacked] == [
        (array.dtype, array.tolist()) for array in arrays
    ]


def test_held_out_scores_match_reference_sampler_and_beat_unigram_baseline(spark):
    rows = generate_markov_texts(150)
    model = PitmanYor()
    scores_df = score_documents(
        create_documents_df(spark, rows), F.col("doc_id") >= 30, model, task_bytes=3000
    )
    held_out = scores_df.filter("NOT learned").orderBy("doc_id").collect()
    expected = compute_expected_scores(
        [text for _, text in rows[30:]], [text for _, text in rows[:30]], model
    )
    assert [row.score for row in held_out] == pytest.approx(expected, rel=0.02)
    assert sum(row.score for row in held_out) == pytest.approx(sum(expected), rel=0.003)
    assert sum(row.score for row in held_out) > 0.97 * sum(
        row.base_score for row in held_out
    )
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in held_out
    )


def test_edge_case_and_hot_bigram_counts_match_brute_force_for_any_fan_out(spark):
    rows = (
        [row[:2] for row in make_edge_case_documents()]
        + generate_markov_texts(50)
        + [(1000 + n, "ha " * 900) for n in range(60)]
    )
    docs = create_documents_df(spark, rows)
    train_filter = F.col("doc_id") % 7 != 0
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id is not None and doc_id % 7
        for token in tokens(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def compute_expected_row(doc_id, text):
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens(text)
        )
        n_known = sum(token in counts for token in tokens(text))
        return (
            doc_id,
            bool(doc_id and doc_id % 7),
            len(tokens(text)),
            n_known,
            counts.total(),
            base_score,
        )

    columns = (
        "doc_id",
        "learned",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    actual = collect_sorted_tuples(
        score_documents(docs, train_filter, SHORT_CHAIN, task_bytes=30_000).select(
            *columns
        )
    )
    expected = sorted(
        (compute_expected_row(*row) for row in rows),
        key=lambda row: (repr(row[:5]), row[5]),
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=lambda row: (repr(row[:5]), row[5])), expected, strict=True
    ):
        assert (
            actual_row[:5] == expected_row[:5]
            and actual_row[5] == pytest.approx(expected_row[5], rel=1e-9)
            and -math.inf < actual_row[6] < 0
        )
    low_fan_out_df = score_documents(
        docs.repartition(5), train_filter, SHORT_CHAIN, task_bytes=30_000, max_fan_out=1
    )
    assert collect_sorted_tuples(low_fan_out_df.select(*columns)) == actual


@pytest.mark.parametrize("rows", [[], [(1, "never learned")]])
def test_all_tokens_are_unknown_without_training_data(spark, rows):
    scores_df = score_documents(
        create_documents_df(spark, rows), F.lit(False), SHORT_CHAIN
    )
    assert collect_sorted_tuples(
        scores_df.select("n_known", "train_tokens", "base_score", "score")
    ) == [(0, 0, 0.0, 0.0)] * len(rows)
