"""Patched frame-of-reference (PFOR) encoding of 32-bit integers (Zukowski et al., ICDE 2006).

Values are encoded in blocks of 128. Each block stores its minimum and bit-packs the deltas from that minimum at
the width required by a given percentile. The high bits of larger deltas are stored in an exception list. All
numbers are little-endian:

    header      value count (u64), bytes per exception (u8)
    index       per block, plus an end sentinel: minimum, plane offset, exception offset (u32 each)
    planes      per block, one 16-byte bit plane per bit of width, least significant first
    positions   per exception, its offset within the block (u8)
    high bits   per exception, the delta right-shifted by the block's bit width
"""

import struct

import numpy as np

BLOCK = 128

_HEADER = struct.Struct("<QB")
_PLANE_BYTES = BLOCK // 8
# Number of blocks encoded at a time, chosen to keep the working arrays in the CPU cache.
_BLOCKS_PER_STEP = 1024


def encode(values: np.ndarray, percentile: float = 90.0) -> bytes:
    """Encode a non-empty array of uint32 values. At most 100 - `percentile` percent are stored as exceptions."""
    rank = int(np.clip(np.ceil(BLOCK * percentile / 100), 1, BLOCK)) - 1
    chunk_size = _BLOCKS_PER_STEP * BLOCK
    encoded_chunks = (
        _encode_blocks(values[offset : offset + chunk_size], rank)
        for offset in range(0, len(values), chunk_size)
    )
    minimums, widths, n_exceptions, planes, positions, high_bits = zip(*encoded_chunks)
    index = np.zeros((1 + sum(map(len, minimums)), 3), "<u4")
    index[:-1, 0] = np.concatenate(minimums)
    index[1:, 1], index[1:, 2] = (
        np.concatenate(widths).cumsum(),
        np.concatenate(n_exceptions).cumsum(),
    )
    high_bytes = np.min_scalar_type(
        max(bits.max(initial=0) for bits in high_bits)
    ).itemsize
    downcast_high_bits = (bits.astype(f"<u{high_bytes}") for bits in high_bits)
    return b"".join(
        [
            _HEADER.pack(len(values), high_bytes),
            index,
            *planes,
            *positions,
            *downcast_high_bits,
        ]
    )


def _encode_blocks(values: np.ndarray, rank: int) -> tuple[np.ndarray, ...]:
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK), "edge"
    ).reshape(-1, BLOCK)
    minimums = blocks.min(axis=1)
    deltas = blocks - minimums[:, None]
    widths = np.frexp(np.sort(deltas, axis=1)[:, rank])[1].astype(np.uint32)
    planes = np.empty((len(blocks), widths.max(), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(delta_bytes & (1 << bit % 8)).reshape(
            -1, _PLANE_BYTES
        )
    high_bits = (deltas >> widths[:, None]).ravel()
    exception_indices = np.flatnonzero(high_bits != 0)
    used_planes = planes[np.arange(planes.shape[1]) < widths[:, None]]
    n_exceptions = np.bincount(exception_indices // BLOCK, minlength=len(blocks))
    return (
        minimums,
        widths,
        n_exceptions,
        used_planes,
        (exception_indices % BLOCK).astype(np.uint8),
        high_bits[exception_indices],
    )


class PackedValues:
    """Random-access reader for the output of `encode`. Each read decodes only the blocks in the requested range."""

    def __init__(self, packed: bytes | memoryview):
        self.n_values, high_bytes = _HEADER.unpack_from(packed)
        index = np.frombuffer(
            packed, "<u4", 3 * (1 - -self.n_values // BLOCK), _HEADER.size
        ).reshape(-1, 3)
        self._minimums, self._plane_starts, self._exception_starts = index.T
        plane_bytes = int(index[-1, 1]) * _PLANE_BYTES
        self.n_exceptions = int(index[-1, 2])
        body = np.frombuffer(packed, np.uint8)[_HEADER.size + index.nbytes :]
        if len(body) != plane_bytes + self.n_exceptions * (1 + high_bytes):
            raise ValueError("The packed values aren't as long as their index says")
        planes, self._positions, high_bits = np.split(
            body, [plane_bytes, plane_bytes + self.n_exceptions]
        )
        self._planes = planes.reshape(-1, _PLANE_BYTES)
        self._high_bits = high_bits.view(f"<u{high_bytes}")

    def read(self, start: int, stop: int) -> np.ndarray:
        if not 0 <= start <= stop <= self.n_values:
            raise IndexError(f"{start}:{stop} isn't within {self.n_values} values")
        start_block = start // BLOCK
        end_block = -(-stop // BLOCK)
        plane_starts = self._plane_starts[start_block : end_block + 1]
        exception_starts = self._exception_starts[start_block : end_block + 1]
        widths = np.diff(plane_starts)
        planes = np.zeros(
            (end_block - start_block, widths.max(initial=0), _PLANE_BYTES), np.uint8
        )
        planes[np.arange(planes.shape[1]) < widths[:, None]] = self._planes[
            plane_starts[0] : plane_starts[-1]
        ]

        values = np.repeat(self._minimums[start_block:end_block], BLOCK)
        for bit_offset in range(0, planes.shape[1], 8):
            delta_bytes = np.zeros(len(values), np.uint8)
            for bit in range(bit_offset, min(bit_offset + 8, planes.shape[1])):
                delta_bytes |= np.unpackbits(planes[:, bit]) * np.uint8(
                    1 << bit - bit_offset
                )
            values += delta_bytes.astype(np.uint32) << bit_offset

        block_indices = np.repeat(
            np.arange(end_block - start_block), np.diff(exception_starts)
        )
        exception_slice = slice(exception_starts[0], exception_starts[-1])
        values[block_indices * BLOCK + self._positions[exception_slice]] += (
            self._high_bits[exception_slice] << widths[block_indices]
        )
        return values[start - start_block * BLOCK : stop - start_block * BLOCK]
