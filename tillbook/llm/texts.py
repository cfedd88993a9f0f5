"""Text utilities for the operators: byte conversion, word splitting, normalization and n-gram hashing."""

import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = ord(" ")
END_OF_TEXT = 0

# All letters and digits have code points below this limit.
_NORMALIZED_CODE_POINTS = 0x34000
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)


def text_bytes(column: str = "text") -> Column:
    """Cast the column to UTF-8 bytes named `text`, with nulls as empty. Binary lets invalid UTF-8 reach a task."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b"")).alias(
        "text"
    )


def decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text`, their composite `row_key`, and the full `row` as a struct to avoid name collisions.

    The key is never null, and it distinguishes rows with the same id but different text.
    """
    row_key = F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text"))
    )
    return docs.select(
        "doc_id", "text", row_key.alias("row_key"), F.struct("*").alias("row")
    )


def split_words(
    texts: pa.Array, lower: bool
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return the distinct words, each word's index into them, and per-text end offsets."""
    strings = texts.cast(pa.binary()).view(pa.string())
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(strings) if lower else strings
    )
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    empty_idx = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    ends = word_lists.offsets.to_numpy()[1:].astype(np.int64)
    word_idx = np.delete(encoded.indices.to_numpy(), empty_idx)
    return (
        encoded.dictionary.view(pa.binary()),
        word_idx,
        ends - np.searchsorted(empty_idx, ends),
    )


@cache
def _normalization_table() -> np.ndarray:
    chars = map(chr, range(_NORMALIZED_CODE_POINTS))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else SPACE
            for c in chars
        ],
        np.uint32,
    )


class NormalizedTexts:
    """Concatenated texts as lowercase code points, with runs of punctuation and whitespace collapsed to one space.

    Text `i` is `codes[starts[i]:ends[i]]`, followed by `END_OF_TEXT`.
    """

    def __init__(self, texts: Sequence[str]):
        raw_codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32
        )
        raw_bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        codes = _normalization_table().take(raw_codes, mode="clip")
        keep_mask = codes != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[raw_bounds[1:] - 1] = True
        codes[raw_bounds[1:] - 1] = END_OF_TEXT
        self._origins = np.flatnonzero(keep_mask)
        self._raw_starts = raw_bounds[:-1]
        self.codes = codes[keep_mask]
        bounds = np.searchsorted(self._origins, raw_bounds)
        self.starts = bounds[:-1]
        self.ends = bounds[1:] - 1 - (self.codes[bounds[1:] - 2] == SPACE)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def original_span(self, text_idx: int, start: int, end: int) -> tuple[int, int]:
        """Map `codes[start:end]` to its span in the original text, as zero-based code point offsets."""
        offset = self._raw_starts[text_idx]
        return int(self._origins[start] - offset), int(
            self._origins[end - 1] + 1 - offset
        )

    def string(self, start: int, end: int) -> str:
        return self.codes[start:end].tobytes().decode("utf-32-le")


def extend_hashes(hashes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the 32-bit hashes of the sequences extended by `suffixes`. The high bits are the best mixed."""
    mixed = hashes * _ODD_MULTIPLIER
    mixed ^= mixed >> 15
    mixed += suffixes
    mixed *= _ODD_MULTIPLIER
    return mixed


def ngram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of `length` code points at each position by repeatedly doubling the window size."""
    hashes, window_size = codes * _ODD_MULTIPLIER, 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = extend_hashes(hashes[:-step], hashes[step:])
        window_size = window_size + step
    return hashes
