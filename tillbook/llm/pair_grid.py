"""Represent a corpus's token bigrams as a sparse matrix partitioned into a grid of blocks.

Rows are contexts and columns are words, so a frequent word is distributed across a whole row or column of blocks.
Contexts and words are keyed by 63-bit hashes, with the highest bit of the key set for words. Row and column sums
are range-partitioned by key, and the partition responsible for a key is its *owner*.

Each task has tokens for every block, which would produce many tiny parcels in a large grid. In that case a task
instead sends one parcel per *diagonal* to a relay, which merges parcels from many tasks and routes their entries
to the blocks on that diagonal.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillbook.llm.parcels import Parcel, pack
from tillbook.llm.tasks import run_bounds
from tillbook.llm.texts import split_words

WORD_BIT = np.uint64(1 << 63)


class Pairs(NamedTuple):
    """Sparse matrix entries in COO format, sorted by row and column. Both are indices into the sorted `keys`."""

    keys: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, parcel: Parcel) -> "Pairs":
        keys, row_lengths, columns, values = parcel.open()
        return cls(
            keys,
            np.repeat(np.arange(len(row_lengths), dtype=np.int32), row_lengths),
            columns,
            values,
        )

    @classmethod
    def joined(cls, parts: Sequence["Pairs"]) -> "Pairs":
        """Concatenate `parts`, reindexed against the union of their keys. The resulting entries are unsorted."""
        keys = np.sort(np.concatenate([part.keys for part in parts]))
        keys = keys[run_bounds(keys)[:-1]]
        return cls(
            keys, *map(np.concatenate, zip(*(part.within(keys)[1:] for part in parts)))
        )

    def summed(self) -> "Pairs":
        """Drop non-positive values, sum the rest by (row, column) and return the sorted entries."""
        flat_indices = self.cells()[self.values > 0]
        values = self.values[self.values > 0]
        order = flat_indices.argsort(kind="stable")
        run_starts = run_bounds(flat_indices[order])[:-1]
        sums = np.add.reduceat(values[order], run_starts, dtype=np.int64)
        return Pairs(
            self.keys, *np.divmod(flat_indices[order[run_starts]], len(self.keys)), sums
        )

    def packed(self) -> bytes:
        return pack(
            self.keys,
            np.bincount(self.rows),
            self.columns.astype(np.int32),
            self.values,
        )

    def within(self, keys: np.ndarray) -> "Pairs":
        """Reindex the entries against `keys`, a sorted superset of the current keys."""
        new_indices = np.searchsorted(keys, self.keys).astype(np.int32)
        return Pairs(
            keys, new_indices[self.rows], new_indices[self.columns], self.values
        )

    def cells(self) -> np.ndarray:
        """Return the row-major flat index of each entry."""
        return self.rows.astype(np.int64) * len(self.keys) + self.columns

    def margins(self, values: np.ndarray | None = None) -> np.ndarray:
        """Return each key's row or column sum of `values`, or its entry count if `values` is None."""
        n_keys = len(self.keys)
        return (
            np.bincount(self.rows, values, n_keys)
            + np.bincount(self.columns, values, n_keys)
        ).astype(np.int64)


@dataclass(frozen=True)
class Grid:
    side: int

    @property
    def n_blocks(self) -> int:
        return self.side**2

    def owners(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's owner partition. The first `n_blocks` hold contexts and the next `n_blocks` hold words."""
        return _assign_key_ranges(keys, 2 * self.n_blocks)

    def owns_words(self, owner: int) -> bool:
        return owner >= self.n_blocks

    def split(
        self, pairs: Pairs, by_diagonal: bool = False
    ) -> Iterator[tuple[int, Pairs]]:
        """Yield the sorted entries of each block or diagonal, reindexed against only the keys they use."""
        keys, rows, columns, values = pairs
        grid_indices = (_assign_key_ranges(keys, 2 * self.side) % self.side).astype(
            np.int32
        )
        diagonals = (grid_indices[rows] + grid_indices[columns]) % self.side
        order = (diagonals * np.int64(len(keys) ** 2) + pairs.cells()).argsort()
        rows = rows[order]
        columns = columns[order]
        values = values[order]
        group_ids = (
            diagonals[order]
            if by_diagonal
            else grid_indices[rows] * self.side + grid_indices[columns]
        )
        for start, stop in pairwise(run_bounds(group_ids)):
            (contexts, local_rows), (words, local_columns) = _factorize(
                rows[start:stop]
            ), _factorize(columns[start:stop])
            local_keys = keys[np.concatenate([contexts, words])]
            yield int(group_ids[start]), Pairs(
                local_keys,
                local_rows,
                local_columns + len(contexts),
                values[start:stop],
            )

    def relay(self, diagonal: int, sender: int, entry_fraction: float) -> int:
        """Return a negative relay address for a parcel holding `entry_fraction` of its sender's entries.

        Larger fractions are distributed across more relays.
        """
        n_relays = self.side << int(entry_fraction * self.side / 2).bit_length()
        return -1 - abs(
            hash((diagonal, n_relays, hash((sender, diagonal)) % n_relays)) // 2
        )


def extract_token_pairs(texts: pa.Array) -> tuple[np.ndarray, Pairs]:
    """Return each text's token count and one unsorted bigram entry per token, with the text index as its value.

    Each text is tokenized into lowercase words followed by an end-of-text token, which also serves as the context
    of the first token.
    """
    unique_words, word_ids, text_ends = split_words(texts, lower=True)
    vocabulary = [*unique_words.to_numpy(zero_copy_only=False), b"\n"]
    keys = (
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        >> 1
    )
    keys, key_indices = np.unique(keys, return_inverse=True)
    tokens = key_indices.astype(np.int32)[
        np.insert(word_ids, text_ends, len(unique_words))
    ]
    n_tokens = np.diff(text_ends, prepend=0) + 1
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), n_tokens)
    return n_tokens, Pairs(
        np.concatenate([keys, keys | WORD_BIT]),
        np.roll(tokens, 1),
        tokens + len(keys),
        text_indices,
    )


def _assign_key_ranges(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(n_ranges) >> 32).astype(np.int64)


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices, avoiding a sort when the value range is narrow."""
    min_value = values.min()
    if values.max() - min_value > 8 * len(values):
        return np.unique(values, return_inverse=True)
    is_present = np.bincount(values - min_value) > 0
    return (
        min_value + np.flatnonzero(is_present),
        (np.cumsum(is_present) - 1)[values - min_value],
    )
