"""Detect approximate matches of benchmark passages in documents using q-gram filtering (Rasmussen et al., 2006).

By the q-gram lemma, a passage of n characters that occurs with at most e edits shares at least n + 1 - q(e + 1)
q-grams with the text, all on e + 1 adjacent diagonals. Shared q-grams are counted in diagonal bands that overlap
by half. Regions that reach the threshold become candidates and are verified by banded alignment. The filter has
no false negatives. Documents are never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.llm.tasks import (
    map_batches,
    split_batches,
    set_default_arrow_batch_size,
    concat_ranges,
    run_bounds,
    repartition_small_input,
    to_arrow_table,
)
from tillbook.llm.texts import (
    END_OF_TEXT,
    NormalizedTexts,
    decode_texts,
    ngram_hashes,
    to_keyed_rows,
    text_bytes,
)
from tillbook.operators.skew import LookupTable

# Indexing this many bytes of benchmark text takes about 130 MB. Only the index is broadcast.
BLOCK_BYTES = 2 << 20
# Longer items are split into overlapping chunks, so a single item cannot produce an oversized block.
MAX_ITEM_CHARS = 100_000

_PIECE_BYTES = 1 << 19
_HITS_PER_STEP = 1 << 20
_ALIGNMENTS_PER_STEP = 1 << 12
_ROWS_PER_STEP = 8
_MAX_BUCKET_BITS = 24
_ONE_EDIT = 1 << 16

_LEAK = pa.schema(
    {
        "span_start": pa.int64(),
        "span_end": pa.int64(),
        "n_passages": pa.int64(),
        "edits": pa.int64(),
        "item_coverage": pa.float64(),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection thresholds, in characters after normalizing case, punctuation and whitespace.

    Passages of `passage_chars` are taken every `stride` characters and at the item's end; a shorter item is a single
    passage. Items shorter than `min_chars` are too common to indicate contamination and produce no passages.
    """

    passage_chars: int = 80
    stride: int = 16
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 24

    def __post_init__(self):
        if not (
            1 <= self.q <= self.min_chars <= self.passage_chars <= 4096
            and self.stride > 0 <= self.error_rate
        ):
            raise ValueError(
                "Need 1 <= q <= min_chars <= passage_chars <= 4096, a stride and an error rate"
            )

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for each passage length, capped so at least one q-gram stays intact."""
        return np.minimum(
            (lengths * self.error_rate + 1e-9).astype(np.int64), lengths // self.q - 1
        )

    def min_shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.q * (self.edit_budget(lengths) + 1)

    def passage_starts(self, length: int) -> list[int]:
        last_start = max(0, length - self.passage_chars)
        return (
            [*range(0, last_start, self.stride), last_start]
            if length >= self.min_chars
            else []
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per span of a document's `text` that matches passages of a benchmark item (`item_id`, `text`).

    The span runs from `span_start` to `span_end` (exclusive), in zero-based code points. `n_passages` is the number
    of matched passages, `edits` their minimum edit distance, and `item_coverage` the fraction of the item they cover.

    Null and empty texts on either side never match, and texts are never truncated. Duplicate documents each produce
    their own rows, duplicate items count once, and null ids are preserved. If either table is empty, so is the
    result. Other columns are ignored. A benchmark larger than `block_bytes` is processed in blocks, and each chunk
    of an item longer than `MAX_ITEM_CHARS` is treated as a separate item.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    step = MAX_ITEM_CHARS - 16 * config.passage_chars
    offset = F.expr(
        f"explode(sequence(0, greatest(length(text) - {MAX_ITEM_CHARS - step + 1}, 0), {step})) AS offset"
    )
    chunks = benchmark.select("item_id", "text").distinct().select("*", offset)
    items = chunks.withColumn(
        "text", F.expr(f"substring(text, offset + 1, {MAX_ITEM_CHARS})")
    )
    items = items.select("item_id", text_bytes())
    n_blocks = math.ceil(
        (items.agg(F.sum(F.length("text") + 16)).first()[0] or 1) / block_bytes
    )
    texts = repartition_small_input(docs.select(id_column, text_bytes()))
    id_fields = (
        to_arrow_schema(df.schema).field(0).with_nullable(True) for df in (texts, items)
    )
    schema = pa.schema([*id_fields, *_LEAK])

    def search_block(block: int) -> DataFrame:
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
        ).toArrow()
        index = PassageIndex(
            block_items["item_id"].to_pylist(),
            decode_texts(block_items["text"]),
            config,
        )
        return map_batches(
            texts,
            partial(
                _find_leaks_in_batches,
                docs.sparkSession.sparkContext.broadcast(index),
                schema,
            ),
            schema,
        )

    return reduce(DataFrame.unionByName, map(search_block, range(n_blocks)))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose own text is flagged by `find_leaks`, keeping the rest unchanged. Ids may repeat or be null."""
    keyed = to_keyed_rows(docs)
    leaks = LookupTable(
        find_leaks(keyed, benchmark, config, "row_key").select("row_key").distinct(),
        ["row_key"],
    )
    return leaks.join_to(keyed.select("row_key", "row"), "left_anti").select("row.*")


def _find_leaks_in_batches(
    index: Broadcast, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, _PIECE_BYTES):
        doc_ids, leaks = chunk[0].to_pylist(), index.value.leaks(
            decode_texts(chunk["text"])
        )
        yield from to_arrow_table(
            ((doc_ids[text_idx], *leak) for text_idx, *leak in leaks), schema
        ).to_batches()


class PassageIndex:
    """Inverted index from q-gram hashes to offsets in the concatenated benchmark items, with passage boundaries."""

    def __init__(self, item_ids: Sequence, texts: Sequence[str], config: MatchConfig):
        items = NormalizedTexts(texts)
        self._matching = config
        self._item_ids = list(item_ids)
        self._codes = items.codes
        self._item_lengths = items.ends - items.starts
        passage_lengths = np.minimum(self._item_lengths, config.passage_chars)
        starts_by_item = map(config.passage_starts, self._item_lengths)
        passages = [
            (item, start)
            for item, starts in enumerate(starts_by_item)
            for start in starts
        ]
        self._items, passage_offsets = np.array(passages, np.int64).reshape(-1, 2).T
        self._starts = items.starts[self._items] + passage_offsets
        self._ends = self._starts + passage_lengths[self._items]
        self._half_band = int(config.edit_budget(np.array(config.passage_chars))) + 1

        self._hashes = ngram_hashes(items.codes, config.q)
        offsets = np.arange(len(self._hashes), dtype=np.int32)
        item_idx = items.text_at(offsets)
        self._min_shared = config.min_shared_grams(passage_lengths)[item_idx].astype(
            np.int16
        )
        offsets = offsets[
            (offsets + config.q <= items.ends[item_idx])
            & (passage_lengths[item_idx] >= config.min_chars)
        ]
        self._bucket_shift = 32 - min(_MAX_BUCKET_BITS, len(offsets).bit_length() + 4)
        buckets = self._hashes[offsets] >> self._bucket_shift
        sizes = np.bincount(buckets, minlength=1 << 32 - self._bucket_shift)
        self._places = offsets[buckets.argsort(kind="stable")]
        self._occupied = sizes > 0
        self._bucket_bounds = np.concatenate(
            [[0], np.cumsum(sizes, dtype=np.int32)], dtype=np.int32
        )

    def leaks(self, texts: Sequence[str]) -> Iterator[tuple]:
        """Yield the text index, item id and `_LEAK` fields for each run of overlapping matches."""
        normalized = NormalizedTexts(texts)
        matches = [
            self._verified(normalized, *regions)
            for regions in self._regions(normalized)
        ]
        if not matches:
            return
        text_idx, passage_idx, edits, start, end = map(np.concatenate, zip(*matches))
        order = np.lexsort((start, self._items[passage_idx], text_idx))
        text_idx, passage_idx, edits, start, end = (
            arr[order] for arr in (text_idx, passage_idx, edits, start, end)
        )
        for low, high in pairwise(run_bounds(text_idx, self._items[passage_idx])):
            item = self._items[passage_idx[low]]
            breaks = (
                low
                + 1
                + np.flatnonzero(
                    start[low + 1 : high] > np.maximum.accumulate(end[low : high - 1])
                )
            )
            for run in map(slice, [low, *breaks], [*breaks, high]):
                # A match near the edge of a band also appears in the adjacent band, with a worse alignment.
                passages, inverse = np.unique(passage_idx[run], return_inverse=True)
                min_edits = np.full(len(passages), _ONE_EDIT)
                np.minimum.at(min_edits, inverse, edits[run])
                is_best = edits[run] == min_edits[inverse]
                span = normalized.original_span(
                    text_idx[low], start[run][is_best].min(), end[run][is_best].max()
                )
                yield text_idx[low], self._item_ids[item], *span, len(
                    passages
                ), min_edits.min(), self._coverage(passages)

    def _coverage(self, passages: np.ndarray) -> float:
        starts = self._starts[passages]
        ends = self._ends[passages]
        gaps = np.maximum(starts[1:] - ends[:-1], 0).sum()
        return (ends[-1] - starts[0] - gaps) / self._item_lengths[
            self._items[passages[0]]
        ]

    def _hits(
        self, normalized: NormalizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text positions and benchmark offsets of matching q-grams, in batches that overlap by one passage."""
        hashes = ngram_hashes(normalized.codes, self._matching.q)
        positions = np.flatnonzero(self._occupied.take(hashes >> self._bucket_shift))
        buckets = hashes[positions] >> self._bucket_shift
        starts = self._bucket_bounds.take(buckets)
        sizes = self._bucket_bounds.take(buckets + 1) - starts
        overlap = self._matching.passage_chars + self._half_band
        for low, high in pairwise(run_bounds(np.cumsum(sizes) // _HITS_PER_STEP)):
            batch = slice(
                low, np.searchsorted(positions, positions[high - 1] + overlap)
            )
            text_pos = np.repeat(positions[batch], sizes[batch])
            offsets = self._places[concat_ranges(starts[batch], sizes[batch])]
            is_match = hashes[text_pos] == self._hashes.take(offsets)
            yield text_pos[is_match], offsets[is_match]

    def _regions(self, normalized: NormalizedTexts) -> Iterator[np.ndarray]:
        """Yield batches of candidates (text, passage, band's lowest diagonal) that meet the q-gram lemma threshold."""
        q = self._matching.q
        half_band = self._half_band
        n_codes = len(self._codes)
        offset_bits = (n_codes + self._matching.passage_chars).bit_length()
        for positions, offsets in self._hits(normalized):
            for shift in 0, half_band:
                # Sort hits by band, then by benchmark offset, preserving each hit's diagonal within the band.
                bands, diagonals = np.divmod(
                    positions - offsets + n_codes + shift, 2 * half_band
                )
                keys, diagonals = np.divmod(
                    np.sort(
                        (bands << offset_bits | offsets) * 2 * half_band + diagonals
                    ),
                    2 * half_band,
                )
                sorted_offsets = keys & (1 << offset_bits) - 1
                last_hits = np.arange(len(keys)) + self._min_shared[sorted_offsets] - 1
                spans = (
                    np.append(keys, np.iinfo(np.int64).max // 2).take(
                        last_hits, mode="clip"
                    )
                    - keys
                    + q
                )
                candidates = np.flatnonzero(spans <= self._matching.passage_chars)

                offset = sorted_offsets[candidates]
                min_diag = (
                    (keys[candidates] >> offset_bits) * 2 * half_band - n_codes - shift
                )
                first_passages = np.searchsorted(self._ends, offset + spans[candidates])
                counts = np.maximum(
                    np.searchsorted(self._starts, offset, "right") - first_passages, 0
                )
                text_idx = normalized.text_at(offset + min_diag + diagonals[candidates])
                regions = np.stack(
                    [
                        np.repeat(text_idx, counts),
                        concat_ranges(first_passages, counts),
                        np.repeat(min_diag, counts),
                    ]
                )
                regions = regions[:, np.lexsort(regions)]
                regions = regions[:, run_bounds(*regions)[:-1]]
                for batch_start in range(0, regions.shape[1], _ALIGNMENTS_PER_STEP):
                    yield regions[:, batch_start : batch_start + _ALIGNMENTS_PER_STEP]

    def _verified(
        self,
        normalized: NormalizedTexts,
        text_idx: np.ndarray,
        passages: np.ndarray,
        min_diag: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, passage, edit distance, start and end of candidates within their edit budget."""
        starts = self._starts[passages]
        lengths = self._ends[passages] - self._starts[passages]
        width = 2 * self._half_band
        patterns = self._codes.take(
            starts + np.arange(lengths.max())[:, None], mode="clip"
        )
        positions = starts + min_diag + np.arange(lengths.max() + width - 1)[:, None]
        bounds = normalized.starts[text_idx], normalized.ends[text_idx]
        in_bounds = (positions >= bounds[0]) & (positions < bounds[1])
        windows = np.where(
            in_bounds, normalized.codes.take(positions, mode="clip"), END_OF_TEXT
        )
        matched, edits, start, end = compute_banded_alignments(
            patterns, lengths, windows, self._matching.edit_budget(lengths)
        )
        spans = (
            np.clip(
                positions[0, matched] + offset, bounds[0][matched], bounds[1][matched]
            )
            for offset in (start, end)
        )
        return text_idx[matched], passages[matched], edits, *spans


def compute_banded_alignments(
    patterns: np.ndarray,
    lengths: np.ndarray,
    windows: np.ndarray,
    max_edits: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return column indices, edit distances and match bounds for patterns found in their window within `max_edits`.

    The band has one diagonal per possible offset of the pattern in the window. Each dynamic programming cell packs
    the edit distance into its high bits and the alignment's start offset into its low bits.
    """
    width = len(windows) - len(patterns) + 1
    active = np.arange(patterns.shape[1])
    cells = np.repeat(np.arange(width, dtype=np.int32)[:, None], len(active), axis=1)
    for start in range(0, len(patterns), _ROWS_PER_STEP):
        texts = windows[start : start + _ROWS_PER_STEP + width].take(active, axis=1)
        n_rows = lengths[active] - start
        for row, pattern_chars in enumerate(
            patterns[start : start + _ROWS_PER_STEP].take(active, axis=1)
        ):
            next_cells = cells + (texts[row : row + width] != pattern_chars) * np.int32(
                _ONE_EDIT
            )
            np.minimum(next_cells[:-1], cells[1:] + _ONE_EDIT, out=next_cells[:-1])
            for gap in 1 << np.arange((width - 1).bit_length(), dtype=np.int32):
                np.minimum(
                    next_cells[gap:],
                    next_cells[:-gap] + gap * _ONE_EDIT,
                    out=next_cells[gap:],
                )
            np.copyto(cells, next_cells, where=row < n_rows)
        within_budget = cells.min(axis=0) // _ONE_EDIT <= max_edits[active]
        active = active[within_budget]
        cells = cells.compress(within_budget, axis=1)
    return (
        active,
        *np.divmod(cells.min(axis=0), _ONE_EDIT),
        lengths[active] + cells.argmin(axis=0),
    )
