"""Tests for reading and writing WARC archives. All pages, records and corruption are synthetic."""

import base64
import hashlib
import io
import random

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import create_documents_df, generate_text
from tillbook.llm.warc import extract_page_id, read_warc, write_warc
from tillbook.llm.warc_format import (
    DICTIONARY_MAGIC,
    WarcError,
    format_record,
    read_archive,
    skippable_frame,
)
from tillbook.operators.skew import BROADCAST_BYTES_SETTING

PAGE_DDL = "page_id long, url string, html string"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2024-01-02T03:04:05Z",
    "WARC-Target-URI": "http://example.com/",
}
VALID_RECORD = format_record(FIELDS, b"hello")

_rng = random.Random(0)
PAGES = [
    *(
        (
            page_id,
            f"http://example.com/{page_id}",
            f"<p>{generate_text(_rng, 80, 'fr')}</p>",
        )
        for page_id in range(200)
    ),
    *(
        (page_id, "http://example.com/copy", "<p>the same</p>")
        for page_id in range(300, 200, -1)
    ),
    *[(400, "http://example.com/twice", "twice")] * 2,
    (401, None, None),
    (402, "", ""),
    (
        -403,
        "http://example.com/a b\r\nWARC-Type: é",
        "\r\n\r\nWARC/1.1\r\n\x00🌿\r\n\r\n",
    ),
    (404, "http://example.com/long", generate_text(_rng, 300_000)),
    (None, "http://example.com/", "<p>the same</p>"),
    (None, None, "alone"),
]


def parse_frames(*frames: bytes, max_bytes: int = 1 << 20) -> list:
    results = read_archive(io.BytesIO(b"".join(frames)), max_bytes)
    return [
        str(result) if isinstance(result, WarcError) else result.payload
        for _, result in results
    ]


def build_expected_records(min_revisit_bytes: int) -> list[tuple]:
    rows = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first_id = min(
            (
                other_id
                for other_id, _, other_html in PAGES
                if (other_html or "") == (html or "") and other_id is not None
            ),
            default=None,
        )
        digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
        if first_id != page_id and len(payload) >= min_revisit_bytes:
            rows.append((page_id, len(payload), digest, "revisit", None, first_id))
        else:
            rows.append((page_id, len(payload), digest, "response", payload, None))
    return rows


@pytest.mark.parametrize("min_revisit_bytes, max_loaded_bytes", [(0, 1 << 20), (1, 0)])
def test_round_trip_stores_duplicate_payloads_as_revisits(
    spark, tmp_path, setting, min_revisit_bytes, max_loaded_bytes
):
    setting(BROADCAST_BYTES_SETTING, max_loaded_bytes)
    output_dir = str(tmp_path / "crawl 1")
    write_warc(
        create_documents_df(spark, PAGES, PAGE_DDL),
        output_dir,
        min_revisit_bytes,
        archive_bytes=20_000,
    )
    records_df = read_warc(
        spark, output_dir, strict=True, max_loaded_bytes=max_loaded_bytes
    )
    id_cols = extract_page_id("record_id").alias("page_id"), extract_page_id(
        "refers_to"
    ).alias("first_id")
    actual_df = records_df.select(
        id_cols[0],
        "payload_bytes",
        "payload_digest",
        "record_type",
        "payload",
        id_cols[1],
    )
    assert_same_rows(
        collect_sorted_tuples(actual_df), build_expected_records(min_revisit_bytes)
    )


def test_archive_starts_with_required_compression_dictionary(spark, tmp_path):
    write_warc(
        create_documents_df(spark, PAGES[:200], PAGE_DDL).coalesce(1), str(tmp_path)
    )
    (file,) = tmp_path.glob("*.warc.zst")
    content = file.read_bytes()
    frames_start = 8 + int.from_bytes(content[4:8], "little")
    assert content[:4] == DICTIONARY_MAGIC.to_bytes(4, "little")
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8:frames_start])
    )
    decompressed = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(parse_frames(content)) == 200
    uncompressed_dict_frame = skippable_frame(DICTIONARY_MAGIC, dictionary.as_bytes())
    assert parse_frames(
        uncompressed_dict_frame, content[frames_start:]
    ) == parse_frames(content)
    assert all("ictionary" in error for error in parse_frames(content[frames_start:]))


@pytest.mark.parametrize(
    "record, error",
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"WARC/9"), "unknown version"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: 4"), "Content-Length"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: +5"), "Content-Length"),
        (VALID_RECORD + VALID_RECORD, "Content-Length"),
        (VALID_RECORD[:-1] + b"x", "Content-Length"),
        (VALID_RECORD.replace(b"hello", b"jello"), "warc-block-digest"),
        (VALID_RECORD.replace(b"WARC-Date", b"Date"), "missing field warc-date"),
        (
            VALID_RECORD.replace(b"WARC-Target", b"Target"),
            "missing field warc-target-uri",
        ),
        (VALID_RECORD.replace(b"2024-01-02T", b"Tuesday "), "malformed date"),
        (VALID_RECORD.replace(b"WARC-Type:", b"WARC Type"), "malformed field"),
        (format_record(FIELDS | {"content-length": "5"}, b"hello"), "repeated field"),
        (
            format_record(FIELDS | {"WARC-Payload-Digest": "sha256:00"}, b"hello"),
            "warc-payload-digest",
        ),
        (format_record(FIELDS, bytes(5000)), "longer than"),
        (format_record(FIELDS, _rng.randbytes(5000)), "longer than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_invalid_record_does_not_affect_adjacent_records(record, error):
    before, actual_error, after = parse_frames(
        *map(zstandard.compress, (VALID_RECORD, record, VALID_RECORD)), max_bytes=2000
    )
    assert before == after == b"hello" and error in actual_error


def test_reader_handles_unsized_frames_folded_headers_and_skippable_frames():
    unsized_frame = zstandard.ZstdCompressor(write_content_size=False).compress(
        VALID_RECORD.replace(b"Type: ", b"TYPE:\r\n\t")
    )
    assert (
        parse_frames(
            unsized_frame,
            skippable_frame(DICTIONARY_MAGIC + 1, b"notes"),
            unsized_frame,
        )
        == [b"hello"] * 2
    )


@settings(max_examples=300)
@given(st.data())
def test_corruption_never_crashes_reader_or_alters_payload(data):
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)
    content = bytearray(frame * 2)
    content[data.draw(st.integers(0, len(content) - 1))] ^= data.draw(
        st.integers(1, 255)
    )
    assert all(
        result == b"hello" or isinstance(result, str)
        for result in parse_frames(content)
    )
    assert (
        "unreadable"
        in parse_frames(frame, frame[: data.draw(st.integers(1, len(frame) - 1))])[1]
    )


def test_invalid_records_are_reported_or_raise_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(zstandard.compress(VALID_RECORD) + b"junk")
    (tmp_path / "empty.warc.zst").touch()
    status_df = read_warc(spark, str(tmp_path)).selectExpr("offset", "error IS NULL")
    assert collect_sorted_tuples(status_df) == [
        (0, True),
        (len(zstandard.compress(VALID_RECORD)), False),
    ]
    with pytest.raises(PythonException, match="cut.warc.zst at byte"):
        read_warc(spark, str(tmp_path), strict=True).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(create_documents_df(spark, [], PAGE_DDL), str(tmp_path / "crawl"))
    assert read_warc(spark, str(tmp_path / "crawl")).isEmpty()
