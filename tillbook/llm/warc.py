"""Read and write web pages as Zstandard-compressed WARC archives. Each task processes whole archives."""

import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import warc_format
from tillbook.llm.files import read_files, write_files
from tillbook.llm.tasks import map_batches, split_batches, repartition_small_input
from tillbook.llm.texts import text_bytes
from tillbook.llm.warc_format import Record, WarcError
from tillbook.operators.skew import LookupTable

SUFFIX = ".warc.zst"
# Standard WARC profile URI for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)

_CONTENT_SCHEMA = pa.schema({"content": pa.binary()})
_PAGE_URN = "urn:tillbook:page:"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_DICTIONARY_BYTES = 64 << 10
_TRAINING_BYTES = 2 << 20
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to archives in the new directory `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written as
    a response and the rest as revisits of it. Each archive gets a compression dictionary trained on its first
    records, unless there are too few to train on.

    Null html is written as an empty payload. A null or empty url falls back to the page's URN, and characters that
    are invalid in a URL are percent-encoded. Duplicate rows produce identical records. Pages with a null id become
    revisits of a matching page that has an id, or responses otherwise. Pages are never split across records. Empty
    input produces no archives. Other columns are ignored.
    """
    df = pages.select(
        F.col("page_id").cast("long"),
        F.expr("binary(string(url)) AS url"),
        text_bytes("html"),
    )
    df = repartition_small_input(df).withColumn(
        "payload_key", F.unhex(F.sha2("text", 256))
    )
    duplicates = (
        df.filter(F.length("text") >= min_revisit_bytes)
        .groupBy("payload_key")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n_pages"))
        .filter("n_pages > 1")
    )
    df = (
        LookupTable(duplicates, ["payload_key"])
        .join_to(df, "left")
        .select("page_id", "url", "text", "first_id")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(date, **page)
            for batch in split_batches(batches, _BATCH_BYTES)
            for page in batch.to_pylist()
        )
        while archive := _build_next_archive(records, archive_bytes):
            yield pa.record_batch([[archive]], _CONTENT_SCHEMA)

    closing_frame = warc_format.skippable_frame(warc_format.SKIPPABLE_MAGICS[0])
    write_files(
        map_batches(df, build_archives, _CONTENT_SCHEMA), path, SUFFIX, closing_frame
    )


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    max_record_bytes: int = 256 << 20,
    max_loaded_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the `*.warc.zst` files at or under `path`, returning one `RECORD_SCHEMA` row per record.

    `payload` is the record block without HTTP headers. For revisit records it is null, and `payload_bytes` and
    `payload_digest` describe the original payload.

    A record that has an invalid frame, header, length or digest, or exceeds `max_record_bytes`, produces a row with
    only `archive`, `offset` and `error` set; with `strict` it fails the job. An empty directory or file produces
    no rows.

    Spark loads archives of up to `max_loaded_bytes` into memory. Larger ones are streamed through `pyarrow.fs`, so
    task memory usage doesn't grow with archive size.
    """
    files = read_files(spark, path, SUFFIX)
    loaded = files.filter(F.col("length") <= max_loaded_bytes).select("path", "content")
    streamed = files.filter(F.col("length") > max_loaded_bytes).selectExpr(
        "path", "binary(NULL) AS content"
    )
    decode = partial(_decode_archives, strict=strict, max_record_bytes=max_record_bytes)
    return map_batches(loaded.unionByName(streamed), decode, RECORD_SCHEMA)


def extract_page_id(record_id: str) -> Column:
    """Extract the page id from a record id generated by `write_warc`. Return null for any other record id."""
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _format_page_record(
    date: str, page_id: int | None, url: bytes | None, text: bytes, first_id: int | None
) -> bytes:
    is_revisit = first_id is not None and first_id != page_id
    urn = f"{_PAGE_URN}{'unknown' if page_id is None else page_id}"
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URL_PUNCTUATION) if url else urn,
        "WARC-Payload-Digest": warc_format.labelled_digest(text),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_PAGE_URN}{first_id}>",
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(text)
    )
    return warc_format.format_record(
        fields, http_headers if is_revisit else http_headers + text
    )


def _take_until_bytes(items: Iterable[bytes], n_bytes: int) -> list[bytes]:
    """Take items until their total size reaches `n_bytes`, including the item that reaches the limit."""
    taken = []
    for item in items:
        taken.append(item)
        n_bytes -= len(item)
        if n_bytes <= 0:
            break
    return taken


def _build_next_archive(records: Iterator[bytes], archive_bytes: int) -> bytes:
    """Compress the next records into an archive. Return empty bytes if `records` is exhausted."""
    samples = _take_until_bytes(records, min(_TRAINING_BYTES, archive_bytes))
    if not samples:
        return b""
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=1024, d=8)
        dict_frames = [
            warc_format.skippable_frame(
                warc_format.DICTIONARY_MAGIC, zstandard.compress(dictionary.as_bytes())
            )
        ]
    except zstandard.ZstdError:
        dictionary, dict_frames = None, []
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    frames = [*dict_frames, *map(compress, samples)]
    return b"".join(
        chain(
            frames,
            _take_until_bytes(
                map(compress, records), archive_bytes - sum(map(len, frames))
            ),
        )
    )


def _open(path: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return io.BytesIO(content.as_py())
    filesystem, file_path = FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), "/:@")
    )
    return io.BufferedReader(filesystem.open_input_file(file_path), 1 << 20)


def _decode_archives(
    batches: Iterator[pa.RecordBatch], strict: bool, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for path, content in (
        file
        for batch in batches
        for file in zip(batch["path"].to_pylist(), batch["content"])
    ):
        with _open(path, content) as stream:
            for offset, result in warc_format.read_archive(stream, max_record_bytes):
                if strict and isinstance(result, WarcError):
                    raise WarcError(f"{path} at byte {offset}: {result}")
                rows.append({"archive": path, "offset": offset, **_columns(result)})
                n_bytes += 1024 + len(rows[-1].get("payload") or b"")
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _columns(result: Record | WarcError) -> dict:
    if isinstance(result, WarcError):
        return {"error": str(result)}
    return result._asdict() | {
        "record_type": result.fields["warc-type"],
        "record_id": result.fields["warc-record-id"],
        "refers_to": result.fields.get("warc-refers-to"),
        "url": result.fields.get("warc-target-uri"),
        "payload_digest": result.fields.get("warc-payload-digest"),
    }
