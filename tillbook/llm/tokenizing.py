"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from functools import cached_property, reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillbook.llm.tasks import concat_ranges
from tillbook.llm.texts import decode_texts, split_words


class TextEncoder:
    """Encodes whole texts with any tokenizer, without truncation, padding or added special tokens.

    The tokenizer file is read at construction, and its contents are serialized to the executors with the encoder.
    """

    batch_bytes = 1 << 20

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        return self._encode_strings(decode_texts(texts))

    def _encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one string per call: larger batches start library threads that oversubscribe the task's single core.
        ids = [
            self._tokenizer.encode_batch_fast([string], add_special_tokens=False)[0].ids
            for string in strings
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.cumsum(
            [len(seq) for seq in ids], dtype=np.int64
        )


class WordEncoder(TextEncoder):
    """A much faster `TextEncoder` for tokenizers that drop whitespace and split words, digits and punctuation.

    Produces the same ids. Each worker tokenizes a word once and caches its ids, for up to about `max_words` words.
    """

    batch_bytes = 3 << 20

    _PROBE = "It's  a probe,\tof 12 wörds\n( or so ) ... Done?! e.g. x:'s"
    # A rare digit that compatible tokenizers encode as a separate token.
    _SEPARATOR = "²"
    _WORDS_PER_CALL = 256

    def __init__(self, tokenizer_path: str, max_words: int = 2_000_000):
        super().__init__(tokenizer_path)
        self._max_words = max_words
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)
        probe = pa.array([self._PROBE.encode()])
        if not np.array_equal(self.encode(probe)[0], super().encode(probe)[0]):
            raise ValueError(
                f"{tokenizer_path} doesn't encode words independently; use a TextEncoder"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        distinct_words, word_idx, word_ends = split_words(
            _separate_punctuation(texts), lower=False
        )
        cache_to_batch = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[cache_to_batch[cache_to_batch >= 0]] = np.flatnonzero(
            cache_to_batch >= 0
        )
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = distinct_words.take(cache_misses)
        new_ids, new_ends = self._encode_words(decode_texts(new_words))
        ids = np.concatenate([self._ids, new_ids])
        bounds = np.concatenate([self._bounds, len(self._ids) + new_ends])
        if (
            max(len(self._words), self._words.nbytes // 32, len(self._ids) // 8)
            < self._max_words
        ):
            self._words, self._ids, self._bounds = (
                pa.concat_arrays([self._words, new_words]),
                ids,
                bounds,
            )

        starts = bounds[cache_idx][word_idx]
        lengths = (bounds[cache_idx + 1] - bounds[cache_idx])[word_idx]
        return (
            ids[concat_ranges(starts, lengths)],
            np.concatenate([[0], np.cumsum(lengths)])[word_ends],
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in separator-delimited batches, falling back to one call per word if the split is ambiguous."""
        separator_ids, _ = self._encode_strings([self._SEPARATOR])
        all_ids = [separator_ids[:0]]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(words), self._WORDS_PER_CALL):
            batch = words[start : start + self._WORDS_PER_CALL]
            ids, _ = self._encode_strings([self._SEPARATOR.join([*batch, ""])])
            split_positions = np.flatnonzero(np.isin(ids, separator_ids))
            if len(separator_ids) == 1 and len(split_positions) == len(batch):
                ids = np.delete(ids, split_positions)
                ends = split_positions - np.arange(len(split_positions))
            else:
                ids, ends = self._encode_strings(batch)
            all_ids.append(ids)
            lengths.append(np.diff(ends, prepend=0))
        return np.concatenate(all_ids), np.cumsum(np.concatenate(lengths))


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before punctuation that follows a lowercase ASCII letter, reducing the distinct word count."""
    _, offsets, data = pa.concat_arrays([texts.cast(pa.binary())]).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    data = np.frombuffer(data, np.uint8, offsets[-1])
    punct_idx = 1 + np.flatnonzero(
        reduce(np.logical_or, (data[1:] == punct for punct in b".,;:!?"))
    )
    punct_idx = punct_idx[data[punct_idx - 1] - np.uint8(ord("a")) < 26]
    buffers = (offsets + np.searchsorted(punct_idx, offsets)).astype(
        np.int32
    ), np.insert(data, punct_idx, ord(" "))
    return pa.Array.from_buffers(
        pa.binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )
