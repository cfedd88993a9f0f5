import random

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    apply_random_edits,
)
from tillbook.llm import decontamination
from tillbook.llm.decontamination import (
    MatchConfig,
    PassageIndex,
    drop_contaminated,
    find_leaks,
)

ITEM_DDL = "item_id long, text string"

_rng = random.Random(0)
ITEMS = [generate_text(_rng, n_words) for n_words in (2, 7, 10, 14, 25, 40)]
FILLER = generate_text(_rng, 50)


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`, using the full DP table."""
    code_points = np.array([*map(ord, text)])
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.concatenate(
            [
                [row[0] + 1],
                np.minimum(row[:-1] + (code_points != ord(char)), row[1:] + 1),
            ]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def compute_expected_leaks(
    texts: list[str], config: MatchConfig
) -> dict[tuple[int, int], tuple[int, int]]:
    leaks = {}
    for (text_idx, text), (item_id, item) in (
        (a, b) for a in enumerate(texts) for b in enumerate(ITEMS)
    ):
        passages = [
            item[start : start + config.passage_chars]
            for start in config.passage_starts(len(item))
        ]
        distances = [
            (substring_edit_distance(passage, text), len(passage))
            for passage in passages
        ]
        match_distances = [
            edits
            for edits, length in distances
            if edits <= config.edit_budget(np.array(length))
        ]
        if match_distances:
            leaks[text_idx, item_id] = len(match_distances), min(match_distances)
    return leaks


@pytest.mark.parametrize(
    "matching, hits_per_step",
    [
        (MatchConfig(), 1 << 20),
        (MatchConfig(), 50),
        (MatchConfig(40, 7, 0.2, 4, 30), 1 << 20),
    ],
)
def test_filtered_search_matches_full_alignment(monkeypatch, matching, hits_per_step):
    monkeypatch.setattr(decontamination, "_HITS_PER_STEP", hits_per_step)
    rng, texts = random.Random(1), []
    for item in ITEMS * 12:
        quoted = apply_random_edits(
            rng,
            item[rng.choice([0, 0, 5, 30]) :] or item,
            int(len(item) * rng.uniform(0, 0.25)),
        )
        texts.append(
            " ".join(
                f"{generate_text(rng, rng.choice([0, 20]))} {quoted} {generate_text(rng, rng.choice([0, 20]))}".split()
            )
        )
    leaks: dict[tuple[int, int], tuple[int, int]] = {}
    for text_idx, item_id, _, _, n_passages, edits, _ in PassageIndex(
        range(len(ITEMS)), ITEMS, matching
    ).leaks(texts):
        previous = leaks.get((text_idx, item_id), (0, edits))
        leaks[text_idx, item_id] = previous[0] + n_passages, min(previous[1], edits)
    assert leaks == compute_expected_leaks(texts, matching) and 15 < len(leaks) < 60


def test_locates_leak_regardless_of_case_and_punctuation():
    quoted = ITEMS[5].upper().replace(" ", ",\n ")
    text = f"🌿 {FILLER}: “{quoted}” {FILLER} {quoted}"
    spans = [(text.index(quoted), text.index("”")), (text.rindex(quoted), len(text))]
    leaks = PassageIndex(range(len(ITEMS)), ITEMS, MatchConfig()).leaks([FILLER, text])
    assert [(*leak[:4], *leak[5:]) for leak in leaks] == [
        (1, 5, *span, 0, 1.0) for span in spans
    ]


def test_ignores_short_overlaps_and_passages_spanning_documents():
    texts = [
        f"{FILLER} {ITEMS[5][40:95]} {FILLER}",
        ITEMS[0],
        ITEMS[3][:35],
        ITEMS[3][35:],
    ]
    assert (
        list(PassageIndex(range(len(ITEMS)), ITEMS, MatchConfig()).leaks(texts)) == []
    )


def test_repetitive_text_yields_single_span():
    assert list(
        PassageIndex([7], ["ab" * 100], MatchConfig()).leaks(["ab" * 20_000])
    ) == [(0, 7, 0, 40_000, 9, 0, 1.0)]


@pytest.fixture
def benchmark(spark):
    return create_documents_df(
        spark,
        [*enumerate(ITEMS[:5]), (4, ITEMS[4]), (None, ITEMS[5]), (8, None), (9, "")],
        ITEM_DDL,
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_finds_leaks_with_edge_case_documents_and_items(spark, benchmark, block_bytes):
    clean_rows = [row[:2] for row in make_edge_case_documents()]
    contaminated_rows = [
        (doc_id, f"{text or ''} {ITEMS[4]}") for doc_id, text in clean_rows
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, [*clean_rows, *contaminated_rows, (1, ITEMS[5])]),
        benchmark,
        block_bytes=block_bytes,
    )
    expected = [(doc_id, 4, len(text)) for doc_id, text in contaminated_rows] + [
        (1, None, len(ITEMS[5]))
    ]
    assert_same_rows(
        collect_sorted_tuples(leaks_df.select("doc_id", "item_id", "span_end")),
        expected,
    )


def test_drops_only_contaminated_rows(spark, benchmark):
    docs = create_documents_df(
        spark, [*make_edge_case_documents(), (900, ITEMS[4]), (None, ITEMS[5])]
    )
    assert collect_sorted_tuples(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_tuples(create_documents_df(spark, make_edge_case_documents()))


def test_empty_corpus_or_benchmark_yields_no_leaks(spark, benchmark):
    assert find_leaks(create_documents_df(spark, []), benchmark).isEmpty()
    assert find_leaks(
        create_documents_df(spark, [(1, ITEMS[5])]),
        create_documents_df(spark, [], ITEM_DDL),
    ).isEmpty()


def test_very_long_item_is_searched_without_truncation(spark):
    item = generate_text(random.Random(2), 40_000)
    excerpts = [
        item[start : start + 120]
        for start in (0, 98_660, decontamination.MAX_ITEM_CHARS - 60, len(item) - 120)
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, list(enumerate([*excerpts, FILLER]))),
        create_documents_df(spark, [(7, item)], ITEM_DDL),
    )
    assert collect_sorted_tuples(leaks_df.select("doc_id", "item_id").distinct()) == [
        (doc_id, 7) for doc_id in range(4)
    ]
