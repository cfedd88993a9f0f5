"""Shuffle NumPy arrays as compressed messages (parcels) when one row per element would be too expensive."""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tillbook.llm.tasks import map_batches, map_groups, to_arrow_table

PARCEL_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "to": pa.int64(),
        "sender": pa.int64(),
        "data": pa.binary(),
        "totals": pa.list_(pa.int64()),
    }
)

_ARRAY_HEADER = struct.Struct("<ccI")


class Parcel(NamedTuple):
    """Serialized 1-D arrays addressed to group `to`. `totals` holds sums Spark can read without decoding `data`."""

    kind: str
    to: int
    sender: int
    data: bytes
    totals: Sequence[int] = ()

    def open(self) -> list[np.ndarray]:
        arrays, offset = [], 0
        while offset < len(self.data):
            original_dtype, stored_dtype, size = _ARRAY_HEADER.unpack_from(
                self.data, offset
            )
            offset += _ARRAY_HEADER.size + size
            planes = np.frombuffer(
                _codec()[1].decompress(self.data[offset - size : offset]), np.uint8
            )
            values = (
                planes.reshape(np.dtype(stored_dtype).itemsize, -1)
                .T.copy()
                .view(stored_dtype)
            )
            arrays.append(values.ravel().astype(original_dtype, copy=False))
        return arrays


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize arrays, downcasting signed integers to the smallest dtype that fits and compressing by byte plane."""
    parts = []
    for array in arrays:
        stored = np.ascontiguousarray(array)
        if array.dtype.kind == "i":
            low = int(array.min(initial=0))
            high = int(array.max(initial=0))
            stored = array.astype(
                np.min_scalar_type(min(low, -high - 1) if low else high)
            )
        planes = stored.reshape(-1).view(np.uint8).reshape(-1, stored.itemsize).T.copy()
        # Flush a block after each byte plane so that it gets its own entropy coding.
        stream = _codec()[0].compressobj(planes.size)
        blocks = [
            stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        data = b"".join([*blocks, stream.flush()])
        parts += [
            _ARRAY_HEADER.pack(
                array.dtype.char.encode(), stored.dtype.char.encode(), len(data)
            ),
            data,
        ]
    return b"".join(parts)


@cache
def _codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


class ParcelGroup:
    """The parcels in one group, accessed by kind and sorted by sender regardless of shuffle order."""

    def __init__(self, rows: pa.Table):
        self._parcels = sorted(_iter_parcels(rows), key=lambda parcel: parcel.sender)
        self.address = self._parcels[0].to

    def __getitem__(self, kind: str) -> list[Parcel]:
        return [parcel for parcel in self._parcels if parcel.kind == kind]

    def joined(self, kind: str) -> list[np.ndarray]:
        """Deserialize all parcels of the given kind and concatenate their corresponding arrays."""
        return [
            np.concatenate(arrays)
            for arrays in zip(*(parcel.open() for parcel in self[kind]))
        ]


def shuffle_and_apply(
    func: Callable[[ParcelGroup], Iterable[Parcel]],
    *parcel_dfs: DataFrame,
    keys: Sequence[str] = ("to",)
) -> DataFrame:
    """Union `parcel_dfs`, shuffle by `keys` and return the parcels produced by applying `func` to each group."""
    parcels_df = reduce(DataFrame.unionByName, parcel_dfs)
    return map_groups(
        parcels_df,
        keys,
        lambda rows: to_arrow_table(func(ParcelGroup(rows)), PARCEL_SCHEMA),
        PARCEL_SCHEMA,
    )


def map_parcels(
    func: Callable[[Parcel], Iterable[Parcel]], parcels_df: DataFrame
) -> DataFrame:
    """Flat-map `func` over the parcels without a shuffle."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parcel in _iter_parcels(batch):
                yield from to_arrow_table(func(parcel), PARCEL_SCHEMA).to_batches()

    return map_batches(parcels_df, process_batches, PARCEL_SCHEMA)


def _iter_parcels(rows: pa.Table | pa.RecordBatch) -> Iterator[Parcel]:
    return map(Parcel, *(rows[name].to_pylist() for name in Parcel._fields))
