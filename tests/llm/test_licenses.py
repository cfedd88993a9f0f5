import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tillbook.llm.license_templates import TEMPLATES, Template
from tillbook.llm.licenses import (
    GRAM_CHARS,
    WINDOW,
    TemplateIndex,
    align,
    scan_licenses,
    winnow,
)
from tillbook.llm.texts import ngram_hashes

FILLER = generate_text(random.Random(0), 200, "fr")
WORDS = st.lists(st.sampled_from("abc"), max_size=10).map(tuple)


def render_template(template: Template) -> str:
    return template.text.replace("{", "").replace("}", "")


MIT = next(
    render_template(template)
    for template in TEMPLATES
    if template[:2] == ("MIT", "text")
)


@pytest.fixture(scope="module")
def scan():
    index = TemplateIndex(TEMPLATES, 0.6)
    return lambda text: index.scan(["All rights", text, "reserved"])[1]


@given(st.lists(st.integers(1, 3), max_size=80))
def test_winnowing_selects_minimum_hash_per_window(codes):
    hashes = ngram_hashes(np.array(codes, np.uint32), GRAM_CHARS).tolist()
    windows = [
        range(start, start + WINDOW) for start in range(len(hashes) - WINDOW + 1)
    ]
    expected = {
        i
        for window in windows
        for i in window
        if hashes[i] == min(hashes[j] for j in window)
    }
    assert winnow(np.array(codes, np.uint32))[0].tolist() == sorted(expected)


@given(WORDS, WORDS)
def test_wide_band_finds_optimal_local_alignment(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(template), len(words)):
        match_score = 2 if template[i] == words[j] else -1
        scores[i + 1, j + 1] = max(
            0, scores[i, j] + match_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    assert align(template, words, 0, 10).score == scores.max()


def test_detects_every_template_with_correct_span(scan):
    for template in TEMPLATES:
        notice = render_template(template).rstrip("./")
        start = len(FILLER) + 4
        expected = (
            template.license,
            template.form,
            1.0,
            start,
            start + len(notice),
            notice,
        )
        assert scan(f"{FILLER} 🌿\n({notice}). {FILLER}") == [expected]


def test_ignores_case_comment_markers_and_line_breaks(scan):
    assert scan(MIT.upper().replace("\n", "\r\n *  ").replace('"', "“"))[0][:3] == (
        "MIT",
        "text",
        1.0,
    )


def test_reports_partial_coverage_for_modified_or_truncated_text(scan):
    words = MIT.split()
    modified_text = " ".join(
        "other words" if i % 10 == 5 else word for i, word in enumerate(words)
    )
    assert [finding[2] for finding in scan(modified_text)] == [
        pytest.approx(0.9, abs=0.02)
    ]
    assert [finding[2] for finding in scan(" ".join(words[len(words) // 4 :]))] == [
        pytest.approx(0.75, abs=0.02)
    ]
    assert scan(" ".join(words[:40])) == []


def test_reports_every_notice_in_text(scan):
    findings = scan(
        "Distributed under the MIT license or licensed under CC BY-SA 4.0. "
        + "All rights reserved. " * 50
    )
    assert [name for name, *_ in findings] == [
        "MIT",
        "CC-BY-SA-4.0",
        *["LicenseRef-All-Rights-Reserved"] * 50,
    ]


def test_detects_spdx_tags(scan):
    findings = scan(
        "// SPDX-License-Identifier: LGPL-3.0-only\nint x;\n# SPDX-License-Identifier: MIT"
    )
    assert [finding[:2] for finding in findings] == [
        ("LGPL-3.0", "tag"),
        ("MIT", "tag"),
    ]
    assert scan("SPDX-License-Identifier: Acme-1.0") == []


@pytest.mark.parametrize(
    "text",
    [
        FILLER,
        "Released under the Acme License.",
        "Some rights reserved.",
        "MIT License",
    ],
)
def test_ignores_non_matching_text(scan, text):
    assert scan(text) == []


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="19 characters"):
        TemplateIndex([Template("X", "notice", "too short")], 0.6)


def test_returns_findings_for_each_edge_case_row(spark):
    rows = [row[:2] for row in make_edge_case_documents()]
    rows_with_notice = [
        (doc_id, f"{text or ''}\nAll rights reserved") for doc_id, text in rows
    ]
    findings_df = scan_licenses(
        create_documents_df(spark, rows + rows_with_notice)
    ).selectExpr("doc_id", "findings.span_end")
    assert_same_rows(
        collect_sorted_tuples(findings_df),
        [(doc_id, []) for doc_id, _ in rows]
        + [(doc_id, [len(text)]) for doc_id, text in rows_with_notice],
    )
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
