"""Detect license notices and license texts in documents.

Templates and documents are normalized and winnowed (Schleimer, Wilkerson and Aiken, SIGMOD 2003), so any common
19-character substring produces a shared fingerprint. An inverted index of template fingerprints provides candidate
templates and their approximate offsets. A banded word-level local alignment around each offset then determines
the template coverage and the matched span. The scan itself requires no shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.license_templates import TEMPLATES, Template
from tillbook.llm.tasks import (
    map_batches,
    split_batches,
    concat_ranges,
    run_bounds,
    repartition_small_input,
)
from tillbook.llm.texts import (
    SPACE,
    NormalizedTexts,
    decode_texts,
    ngram_hashes,
    text_bytes,
)

GRAM_CHARS = 12
WINDOW = 8
# Limits the size of the index, which is broadcast.
MAX_TEMPLATE_CHARS = 16 << 20

_CHUNK_BYTES = 1 << 18
_FILTER_BITS = 20
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_REQUIRED_WORDS_PATTERN = re.compile(r"\{(.*?)\}", re.DOTALL)

_FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "form": pa.string(),
        "coverage": pa.float64(),
        "span_start": pa.int64(),
        "span_end": pa.int64(),
        "span_text": pa.string(),
    }
)
_FINDINGS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "findings": pa.list_(_FINDING_TYPE)}
)


class Alignment(NamedTuple):
    """A local alignment: its score, its word span [`start`, `end`) in the text and the `matched` template words."""

    score: int
    start: int
    end: int
    matched: tuple[str, ...]


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return `doc_id` and the license `findings`, ordered by position, for each row of `docs_df`.

    Each finding contains the template's `license` and `form`, the fraction of template words matched (`coverage`)
    and `span_text`, located at zero-based code point offsets [`span_start`, `span_end`). Matching ignores case,
    punctuation and line breaks. When findings overlap, the highest alignment score is kept, with ties broken by
    higher coverage and then by template order.

    Null and empty texts have no findings. Texts are never truncated. Duplicate rows and rows with null ids are
    preserved, and empty input returns an empty result. Columns other than `doc_id` and `text` are ignored.
    """
    broadcast_index = docs_df.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, min_coverage)
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _CHUNK_BYTES):
            yield pa.record_batch(
                [
                    chunk["doc_id"],
                    broadcast_index.value.scan(decode_texts(chunk["text"])),
                ],
                _FINDINGS_SCHEMA,
            )

    return map_batches(
        repartition_small_input(
            docs_df.select(F.col("doc_id").cast("long"), text_bytes())
        ),
        scan_batches,
        _FINDINGS_SCHEMA,
    )


def winnow(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of n-grams with the minimum hash in at least one sliding window."""
    hashes = ngram_hashes(codes, GRAM_CHARS)
    if len(hashes) < WINDOW:
        return np.zeros(0, np.int64), hashes[:0]
    window_minimums = _sliding_window_reduce(np.minimum, hashes)
    positions = np.flatnonzero(
        hashes
        == _sliding_window_reduce(np.maximum, np.pad(window_minimums, WINDOW - 1))
    )
    return positions, hashes[positions]


def _sliding_window_reduce(reduce_fn: np.ufunc, values: np.ndarray) -> np.ndarray:
    width = 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        values = reduce_fn(values[:-step], values[step:])
        width = width + step
    return values


@lru_cache(maxsize=1024)
def align(
    template: tuple[str, ...], words: tuple[str, ...], shift: int, band: int
) -> Alignment:
    """Return the best Smith-Waterman local alignment with template word i within `band` of text word i + `shift`."""
    # A path is (score, start word index, matches), with the matches stored as a linked list in reverse order.
    empty_path = best_path = (0, 0, ())
    prev_row: dict[int, tuple] = {}
    end = 0
    for i, template_word in enumerate(template):
        row: dict[int, tuple] = {}
        for column in range(
            max(0, i + shift - band), min(len(words), i + shift + band + 1)
        ):
            score, start, matches = prev_row.get(column - 1, empty_path)
            if words[column] == template_word:
                path = (
                    score + _MATCH,
                    start if score else column,
                    (template_word, matches),
                )
                if path[0] > best_path[0]:
                    best_path, end = path, column + 1
            else:
                path = (score + _MISMATCH, start, matches)
            for score, start, matches in prev_row.get(column, empty_path), row.get(
                column - 1, empty_path
            ):
                if score + _GAP > path[0]:
                    path = (score + _GAP, start, matches)
            if path[0] > 0:
                row[column] = path
        prev_row = row
    score, start, matches = best_path
    matched = []
    while matches:
        word, matches = matches
        matched.append(word)
    return Alignment(score, start, end, tuple(reversed(matched)))


class TemplateIndex:
    """A sorted inverted index from winnowed fingerprints to their templates and starting word positions."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        if (
            not 0
            < sum(len(template.text) for template in templates)
            <= MAX_TEMPLATE_CHARS
        ):
            raise ValueError(
                f"The templates must hold 1 to {MAX_TEMPLATE_CHARS} characters"
            )
        self._templates = list(templates)
        self._min_coverage = min_coverage
        self._words = [_normalize_and_tokenize(template.text) for template in templates]
        self._key_words = [
            set(
                _normalize_and_tokenize(
                    " ".join(_REQUIRED_WORDS_PATTERN.findall(template.text))
                )
            )
            for template in templates
        ]
        postings = []
        for template_id, template in enumerate(templates):
            normalized = NormalizedTexts([template.text])
            positions, hashes = winnow(normalized.codes[: normalized.ends[0]])
            if not len(hashes):
                raise ValueError(
                    f"A template needs {GRAM_CHARS + WINDOW - 1} characters: {template.text!r}"
                )
            postings.append(
                (
                    hashes,
                    np.full(len(hashes), template_id),
                    np.searchsorted(_find_word_ends(normalized), positions),
                )
            )
        hashes, template_ids, word_indices = map(np.concatenate, zip(*postings))
        order = hashes.argsort(kind="stable")
        self._hashes = hashes[order]
        self._numbers = template_ids[order]
        self._word_at = word_indices[order]
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[hashes % len(self._filter)] = True
        # One changed word alters the fingerprints of about four words, so the threshold is well below min_coverage.
        self._min_shared = np.array(
            [len(set(entry[0])) * min_coverage / 4 for entry in postings]
        )

    def scan(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return the license findings for each text."""
        normalized = NormalizedTexts(texts)
        word_ends = _find_word_ends(normalized)
        findings: list[list[tuple]] = [[] for _ in texts]
        for text_index, candidates in self._candidates(normalized, word_ends):
            words = tuple(
                normalized.string(
                    normalized.starts[text_index], normalized.ends[text_index]
                ).split(" ")
            )
            word_offset = int(np.searchsorted(word_ends, normalized.starts[text_index]))
            matches = [
                (template_id, alignment)
                for template_id, shifts in candidates
                for alignment in self._matches(template_id, shifts, words)
            ]
            for template_id, match in self._best_apart(matches, len(words)):
                start = word_ends[word_offset + match.start] - len(words[match.start])
                start, end = normalized.original_span(
                    text_index, start, word_ends[word_offset + match.end - 1]
                )
                template = self._templates[template_id]
                coverage = self._coverage(template_id, match)
                findings[text_index].append(
                    (
                        template.license,
                        template.form,
                        coverage,
                        start,
                        end,
                        texts[text_index][start:end],
                    )
                )
        return findings

    def _candidates(
        self, normalized: NormalizedTexts, word_ends: np.ndarray
    ) -> Iterator[tuple[int, list]]:
        """Return (text index, [(template id, word shifts)]) for texts and templates that share enough fingerprints."""
        positions, hashes = winnow(normalized.codes)
        passes_filter = self._filter[hashes % len(self._filter)]
        positions = positions[passes_filter]
        hashes = hashes[passes_filter]
        posting_starts = np.searchsorted(self._hashes, hashes)
        n_postings = np.searchsorted(self._hashes, hashes, "right") - posting_starts
        postings = concat_ranges(posting_starts, n_postings)
        positions = np.repeat(positions, n_postings)
        order = np.lexsort((self._numbers[postings], normalized.text_at(positions)))
        postings = postings[order]
        positions = positions[order]

        text_indices = normalized.text_at(positions)
        template_ids = self._numbers[postings]
        hashes = self._hashes[postings].tolist()
        word_indices = np.searchsorted(word_ends, positions) - np.searchsorted(
            word_ends, normalized.starts[text_indices]
        )
        shifts = (word_indices - self._word_at[postings]).tolist()
        candidates_by_text: dict[int, list] = {}
        for start, stop in pairwise(run_bounds(text_indices, template_ids).tolist()):
            if len(set(hashes[start:stop])) >= self._min_shared[template_ids[start]]:
                candidates_by_text.setdefault(int(text_indices[start]), []).append(
                    (int(template_ids[start]), shifts[start:stop])
                )
        return iter(candidates_by_text.items())

    def _matches(
        self, template_id: int, shifts: list[int], words: tuple[str, ...]
    ) -> Iterator[Alignment]:
        """Yield matches around each shift, most frequent first, skipping shifts within half a band of one tried."""
        template = self._words[template_id]
        required_words = self._key_words[template_id]
        band = 2 + len(template) // 8
        covered_shifts = set()
        for shift, _ in Counter(shifts).most_common():
            if shift in covered_shifts:
                continue
            covered_shifts.update(range(shift - band // 2, shift + band // 2 + 1))
            window_start = max(0, shift - band)
            window_words = words[window_start : shift + len(template) + band]
            if required_words.issubset(window_words):
                match = align(template, window_words, shift - window_start, band)
                if self._coverage(
                    template_id, match
                ) >= self._min_coverage and required_words.issubset(match.matched):
                    yield match._replace(
                        start=window_start + match.start, end=window_start + match.end
                    )

    def _coverage(self, template_id: int, match: Alignment) -> float:
        return len(match.matched) / len(self._words[template_id])

    def _best_apart(
        self, matches: list[tuple[int, Alignment]], n_words: int
    ) -> list[tuple[int, Alignment]]:
        is_covered, selected = np.zeros(n_words, bool), []
        for template_id, match in sorted(
            matches, key=lambda item: (-item[1].score, -self._coverage(*item), item[0])
        ):
            if match.matched and not is_covered[match.start : match.end].any():
                is_covered[match.start : match.end] = True
                selected.append((template_id, match))
        return sorted(selected, key=lambda item: item[1].start)


def _normalize_and_tokenize(text: str) -> tuple[str, ...]:
    normalized = NormalizedTexts([text])
    return tuple(normalized.string(0, normalized.ends[0]).split())


def _find_word_ends(normalized: NormalizedTexts) -> np.ndarray:
    return np.flatnonzero(normalized.codes <= SPACE)
