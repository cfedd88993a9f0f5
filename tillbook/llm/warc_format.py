"""Binary format of Zstandard-compressed WARC archives (ISO 28500 and RFC 8878).

An archive may begin with a skippable frame containing its dictionary, optionally compressed. Each record
is then stored in its own frame. Other skippable frames are ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for data frames, skippable frames and the dictionary frame.
DATA_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

# Supported versions, fields required on every record, and additional required fields per record type.
VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
REQUIRED_FIELDS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
    "conversion": ("warc-target-uri",),
    "continuation": (
        "warc-target-uri",
        "warc-segment-origin-id",
        "warc-segment-number",
    ),
}

BLANK_LINE = b"\r\n\r\n"

_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII)
_FIELD_NAME = re.compile(r"[\w!#$%&'*+.^`|~-]+", re.ASCII)
_FOLD = re.compile(r"\r\n[ \t]+")
_LENGTH = re.compile(r"\d{1,18}", re.ASCII)
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})\b", re.IGNORECASE)
_RUN_LENGTH_BLOCK = 1


class WarcError(ValueError):
    """An archive or one of its records is malformed."""


class Record(NamedTuple):
    """A parsed record with lowercase field names. Revisits have no payload but report the original payload's size."""

    fields: dict[str, str]
    payload: bytes | None
    payload_bytes: int | None


def skippable_frame(magic: int, content: bytes = b"") -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def parse_record(content: bytes) -> Record:
    """Parse a single record, validating its version, fields, length and digests."""
    header, _, body = content.partition(BLANK_LINE)
    fields = _parse_fields(header.decode(errors="replace"))
    length = fields["content-length"]
    if (
        not _LENGTH.fullmatch(length)
        or len(body) != int(length) + len(BLANK_LINE)
        or not body.endswith(BLANK_LINE)
    ):
        raise WarcError(
            f"Content-Length is {length[:40]}, but the frame doesn't end after such a block"
        )
    block = body[: -len(BLANK_LINE)]
    _check_digest(fields, "warc-block-digest", block)

    http_headers, payload = b"", block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_headers, _, payload = block.partition(BLANK_LINE)
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(http_headers)
        return Record(fields, None, int(length_match[1]) if length_match else None)
    # Skip truncated, segmented or chunked payloads: their digest may not be of the bytes stored in this record.
    if not (
        {"warc-truncated", "warc-segment-number"} & fields.keys()
        or b"chunked" in http_headers.lower()
    ):
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload, len(payload))


def _parse_fields(header: str) -> dict[str, str]:
    version, *lines = _FOLD.sub(" ", header).split("\r\n")
    if version not in VERSIONS:
        raise WarcError(f"unknown version {version[:40]!r}")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if not colon or not _FIELD_NAME.fullmatch(name):
            raise WarcError(f"malformed field {line[:40]!r}")
        if name in fields and name in MANDATORY_FIELDS:
            raise WarcError(f"repeated field {name}")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name in MANDATORY_FIELDS + REQUIRED_FIELDS_BY_TYPE.get(
        fields.get("warc-type"), ()
    ):
        if not fields.get(name):
            raise WarcError(f"missing field {name}")
    if not _DATE.fullmatch(fields["warc-date"]):
        raise WarcError(f"malformed date {fields['warc-date'][:40]!r}")
    return fields


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = (
        fields.get(name, "").lower().replace("-", "").partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise WarcError(f"{name} doesn't match")


def read_archive(
    stream: BinaryIO, max_record_bytes: int
) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield each data frame's offset with its parsed record or error, holding one frame in memory at a time.

    A corrupt record doesn't affect the others. A corrupt dictionary or frame boundary makes the rest of the
    archive unreadable.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := stream.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic == DATA_MAGIC:
                frame = _read_data_frame(stream, magic_bytes, max_record_bytes)
                try:
                    yield offset, parse_record(
                        _decompress(decompressor, frame, max_record_bytes)
                    )
                except (WarcError, zstandard.ZstdError) as error:
                    yield offset, WarcError(str(error))
            elif magic in SKIPPABLE_MAGICS:
                size = int.from_bytes(_read_exactly(stream, 4), "little")
                if size > max_record_bytes:
                    raise WarcError(
                        f"a skippable frame is longer than {max_record_bytes} bytes"
                    )
                content = _read_exactly(stream, size)
                if magic == DICTIONARY_MAGIC:
                    decompressor = _build_decompressor(content, max_record_bytes)
            else:
                raise WarcError("no Zstandard frame starts here")
            offset = stream.tell()
    except (WarcError, zstandard.ZstdError) as error:
        yield offset, WarcError(f"{error}; the rest of the archive is unreadable")


def _build_decompressor(content: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decompress(zstandard.ZstdDecompressor(), content, max_bytes)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _read_data_frame(
    stream: BinaryIO, magic_bytes: bytes, max_bytes: int
) -> bytes | None:
    """Read a frame block by block. If it exceeds `max_bytes`, skip past it and return None."""
    frame = bytearray(magic_bytes + _read_exactly(stream, 1))
    frame += _read_exactly(stream, zstandard.frame_header_size(frame) - len(frame))
    has_checksum, is_last = frame[4] & 4, False
    while not is_last:
        header = _read_exactly(stream, 3)
        bits = int.from_bytes(header, "little")
        is_last = bits & 1
        block_type = bits >> 1 & 3
        block_size = bits >> 3
        block = _read_exactly(
            stream, 1 if block_type == _RUN_LENGTH_BLOCK else block_size
        )
        if len(frame) <= max_bytes:
            frame += header + block
    frame += _read_exactly(stream, 4 if has_checksum else 0)
    return bytes(frame) if len(frame) <= max_bytes else None


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes | None, max_bytes: int
) -> bytes:
    if frame is None or zstandard.frame_content_size(frame) > max_bytes:
        raise WarcError(f"the record is longer than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size:
        raise WarcError("the archive ends within a frame")
    return content
