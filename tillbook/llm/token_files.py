"""Read and write a corpus as binary files of token ids, sorted by ascending `doc_id`.

A token directory contains the files `blocks/*.pfor`, ordered by name, and the Parquet table `manifest`, which is
written last and records each file's global token offset. Documents never span files. The file layout is:

    header      "TOKENS01", token count (u64), document count (u32), CRC-32 of the next two sections (u32), big-endian
    documents   per document: doc_id (i64), has_id flag (u8), token end offset (u32), little-endian
    ids         patched frame-of-reference blocks with their index; see `pfor`
    trailer     "DONE"
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import pfor
from tillbook.llm.files import read_files, write_files
from tillbook.llm.tasks import (
    map_batches,
    split_batches,
    set_default_arrow_batch_size,
    run_bounds,
)
from tillbook.llm.texts import text_bytes
from tillbook.llm.tokenizing import TextEncoder
from tillbook.operators.ordered import OrderedGroups, RunningSum
from tillbook.operators.skew import LookupTable
from tillbook.session import truncate_lineage

SUFFIX = ".pfor"

_MAGIC, _TRAILER = b"TOKENS01", b"DONE"
_HEADER = struct.Struct(">8sQII")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<u4")])
_IDS_PER_READ = 1 << 18

_CONTENT_SCHEMA = pa.schema({"content": pa.binary()})
_UNPACKED_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "doc_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    file_ids: int = 1 << 24,
    percentile: float = 90.0,
) -> None:
    """Tokenize each `text`, append `end_id`, and write a new token directory with about `file_ids` tokens per file.

    A null or empty text is encoded as just `end_id`. Rows with the same `doc_id` are all written, ordered by text
    hash, and null ids sort first. A text is never split across files, however long. Empty input writes no token
    files. Other columns are ignored.
    """
    spark = docs.sparkSession
    set_default_arrow_batch_size(spark)
    texts_df = docs.select(F.col("doc_id").cast("long"), text_bytes())
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, ids in _encode_files(
            batches, broadcast_encoder.value, end_id, file_ids
        ):
            yield pa.record_batch(
                [[_serialize_file(documents, ids, percentile)]], _CONTENT_SCHEMA
            )

    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_files(
        map_batches(sorted_df, encode_partition, _CONTENT_SCHEMA),
        f"{path}/blocks",
        SUFFIX,
        _TRAILER,
    )

    n_ids_expr = f"cast(conv(hex(substring(content, {len(_MAGIC) + 1}, 8)), 16, 10) AS long) AS n_ids"
    token_counts_df = truncate_lineage(
        _files(spark, path).selectExpr("file", n_ids_expr)
    )
    offsets_df = OrderedGroups(token_counts_df, [], ["file"]).annotate(
        token_counts_df, file_end=RunningSum("n_ids")
    )
    offsets_df.selectExpr(
        "file", "file_end - n_ids AS file_start", "n_ids"
    ).write.parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory as one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` are little-endian unsigned 32-bit integers. The read fails if a file is corrupt or missing.
    """
    manifest = LookupTable(spark.read.parquet(f"{path}/manifest"), ["file"])
    files_df = _files(spark, path)
    if manifest.join_to(files_df.select("file")).count() != manifest.n_rows:
        raise FileNotFoundError(f"{path} lacks files that its manifest lists")
    documents_df = manifest.join_to(map_batches(files_df, _unpack, _UNPACKED_SCHEMA))
    return documents_df.selectExpr(
        "doc_id", "file_start + offset AS start", "length(ids) DIV 4 AS n_tokens", "ids"
    )


class TokenFile:
    """Reader for a single token file. The token ids of document `i` are `ids.read(bounds[i], bounds[i + 1])`."""

    def __init__(self, content: bytes | memoryview):
        content = memoryview(content).cast("B")
        magic, _, n_documents, checksum = _HEADER.unpack_from(content)
        body = content[_HEADER.size : -len(_TRAILER)]
        if (
            magic != _MAGIC
            or content[-len(_TRAILER) :] != _TRAILER
            or zlib.crc32(body) != checksum
        ):
            raise ValueError("The token file is damaged")
        documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.bounds = np.concatenate([[0], documents["end"]])
        self.ids = pfor.PackedValues(body[documents.nbytes :])


def _files(spark: SparkSession, path: str) -> DataFrame:
    files_df = read_files(spark, f"{path}/blocks", SUFFIX)
    return files_df.selectExpr("substring_index(path, '/', -1) AS file", "content")


def _encode_files(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int, file_ids: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokenize the batches and yield the document table and token ids for each output file."""
    buffer, n_ids = [], 0
    for batch in split_batches(batches, min(encoder.batch_bytes, file_ids)):
        ids, ends = encoder.encode(batch["text"])
        documents = np.empty(len(batch), _DOCUMENT_DTYPE)
        documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        documents["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        documents["end"] = n_ids + ends + np.arange(1, len(batch) + 1)
        ids = np.insert(ids, ends, end_id)
        buffer.append((documents, ids.astype(np.min_scalar_type(ids.max()))))
        n_ids += len(ids)
        if n_ids >= file_ids:
            n_ids = 0
            yield _drain_buffer(buffer)
    if buffer:
        yield _drain_buffer(buffer)


def _drain_buffer(
    buffer: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate a file's buffered chunks and release their memory before the file is serialized."""
    pa.default_memory_pool().release_unused()
    documents, ids = map(np.concatenate, zip(*buffer))
    buffer.clear()
    return documents, ids


def _serialize_file(documents: np.ndarray, ids: np.ndarray, percentile: float) -> bytes:
    doc_table = documents.tobytes()
    packed_ids = pfor.encode(ids, percentile)
    checksum = zlib.crc32(packed_ids, zlib.crc32(doc_table))
    return b"".join(
        [
            _HEADER.pack(_MAGIC, len(ids), len(documents), checksum),
            doc_table,
            packed_ids,
        ]
    )


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, content in zip(batch["file"], batch["content"]):
            token_file = TokenFile(content.as_buffer())
            for start_doc, end_doc in pairwise(
                run_bounds(token_file.bounds[:-1] // _IDS_PER_READ)
            ):
                bounds = token_file.bounds[start_doc : end_doc + 1]
                ids = token_file.ids.read(int(bounds[0]), int(bounds[-1])).astype(
                    "<u4", copy=False
                )
                ids_per_doc = [
                    ids[start:stop].tobytes()
                    for start, stop in pairwise((bounds - bounds[0]).tolist())
                ]
                columns = [
                    pa.repeat(file_name, end_doc - start_doc),
                    token_file.doc_ids[start_doc:end_doc],
                    bounds[:-1],
                    ids_per_doc,
                ]
                yield pa.record_batch(columns, _UNPACKED_SCHEMA)
