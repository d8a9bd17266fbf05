"""Binary format of a Zstandard WARC archive (ISO 28500, RFC 8878).

An archive starts with a skippable frame containing its dictionary, followed by one frame per
record. Any other skippable frame is an extension, which readers ignore.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

RESPONSE, REVISIT = "response", "revisit"

# Magic numbers for a data frame, the start of the skippable frame range, and the dictionary frame.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
EXTENSION_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

# Supported WARC versions, and patterns for the headers required on every record.
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(
        r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?", re.ASCII
    ),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
# Additional headers required for specific record types.
_REQUIRED_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    RESPONSE: ("warc-target-uri",),
    REVISIT: ("warc-target-uri", "warc-profile"),
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_HEADER_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_DOUBLE_CRLF = b"\r\n\r\n"
_RUN_LENGTH_BLOCK = 1
_SEARCH_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """A frame's location, with either its headers (lowercase names) and payload, or an error."""

    offset: int
    length: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding Content-Length and omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}.items()
    lines = (f"{name}: {value}" for name, value in fields if value is not None)
    return b"".join(
        (
            "\r\n".join((_VERSIONS[-1], *lines)).encode(),
            _DOUBLE_CRLF,
            block,
            _DOUBLE_CRLF,
        )
    )


def skippable_frame(magic: int, content: bytes) -> bytes:
    """Build a frame that Zstandard decoders skip."""
    return struct.pack("<II", magic, len(content)) + content


def scan_archive(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Decode and validate each frame. On corruption, yield an error and resume at the next one."""
    decompressor = zstandard.ZstdDecompressor()
    while magic := stream.read(4):
        offset = stream.tell() - len(magic)
        magic_number = int.from_bytes(magic, "little")
        try:
            if magic == FRAME_MAGIC:
                frame = _read_frame(stream, max_record_bytes)
                content = _decompress_frame(frame, decompressor, max_record_bytes)
                yield Record(offset, len(frame), *_parse_record(content))
            elif magic_number & ~0xF == EXTENSION_MAGIC:
                size = int.from_bytes(_read_exact(stream, 4), "little")
                content = _read_exact(stream, _check_size_limit(size, max_record_bytes))
                if magic_number == DICTIONARY_MAGIC:
                    decompressor = _create_decompressor(content, max_record_bytes)
            else:
                raise CorruptArchiveError("no frame starts here")
        except (CorruptArchiveError, zstandard.ZstdError) as exc:
            _seek_frame(stream, offset + 1)
            yield Record(offset, stream.tell() - offset, error=str(exc))


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise CorruptArchiveError("the archive ends inside a frame")
    return data


def _check_size_limit(size: int, limit: int) -> int:
    if size > limit:
        raise CorruptArchiveError(f"a frame is larger than {limit} bytes")
    return size


def _read_frame(stream: BinaryIO, limit: int) -> bytes:
    """Read the frame whose magic number was just consumed, using block headers to find its end."""
    frame = bytearray(FRAME_MAGIC + _read_exact(stream, 1))
    frame += _read_exact(stream, zstandard.frame_header_size(frame) - len(frame))
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        frame += _read_exact(stream, 3)
        header = int.from_bytes(frame[-3:], "little")
        is_last = header & 1
        block_type = header >> 1 & 3
        size = header >> 3
        frame += _read_exact(stream, 1 if block_type == _RUN_LENGTH_BLOCK else size)
        _check_size_limit(len(frame), limit)
    return bytes(frame + _read_exact(stream, 4 * has_checksum))


def _seek_frame(stream: BinaryIO, start: int) -> None:
    """Seek to the first data frame at or after ``start``, or to EOF if there is none."""
    while True:
        stream.seek(start)
        window = stream.read(_SEARCH_BYTES + len(FRAME_MAGIC))
        if FRAME_MAGIC in window:
            stream.seek(start + window.index(FRAME_MAGIC))
        if FRAME_MAGIC in window or len(window) <= _SEARCH_BYTES:
            return
        start += _SEARCH_BYTES


def _decompress_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, limit: int
) -> bytes:
    _check_size_limit(zstandard.frame_content_size(frame), limit)
    return decompressor.decompress(frame, max_output_size=limit)


def _create_decompressor(dictionary: bytes, limit: int) -> zstandard.ZstdDecompressor:
    """Create a decompressor from a dictionary, which may itself be compressed."""
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = _decompress_frame(dictionary, zstandard.ZstdDecompressor(), limit)
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_FULLDICT
    )
    return zstandard.ZstdDecompressor(dict_data=zstd_dict)


def _parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse the headers and payload from a frame's content, which must be exactly one record."""
    header_bytes, _, body = content.partition(_DOUBLE_CRLF)
    headers = _parse_headers(header_bytes.decode(errors="replace"))
    length = int(headers["content-length"])
    if body[length:] != _DOUBLE_CRLF:
        raise CorruptArchiveError(
            f"Content-Length is {length}, but the block does not end there"
        )
    payload = body[:length]
    if headers.get("content-type", "").lower().startswith("application/http"):
        payload = payload.partition(_DOUBLE_CRLF)[2]
    _check_digest(headers.get("warc-block-digest"), memoryview(body)[:length], "block")
    is_partial = headers.keys() & {"warc-truncated", "warc-segment-number"}
    if headers["warc-type"] != REVISIT and not is_partial:
        _check_digest(headers.get("warc-payload-digest"), payload, "payload")
    return headers, payload


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *lines = _LINE_FOLD_PATTERN.sub(" ", header_text).split("\r\n")
    if version not in _VERSIONS:
        raise CorruptArchiveError(f"{version[:20]!r} is no known WARC version")
    headers: dict[str, str] = {}
    for line in lines:
        if not (match := _HEADER_FIELD_PATTERN.fullmatch(line)):
            raise CorruptArchiveError(f"{line[:40]!r} is no header field")
        name = match[1].lower()
        value = match[2].strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name, pattern in _REQUIRED_HEADERS.items():
        if not pattern.fullmatch(headers.get(name, "")):
            raise CorruptArchiveError(
                f"the field {name} is missing, repeated or malformed"
            )
    for name in _REQUIRED_HEADERS_BY_TYPE.get(headers["warc-type"], ()):
        if not headers.get(name):
            raise CorruptArchiveError(
                f"a {headers['warc-type']} record needs the field {name}"
            )
    return headers


def _check_digest(
    expected: str | None, data: bytes | memoryview, part_name: str
) -> None:
    """Verify a base16 or base32 digest. Missing digests and unknown algorithms are skipped."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        if value != digest.hex() and value.rstrip("=") != _base32(digest):
            raise CorruptArchiveError(f"the {part_name} does not match its digest")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=").lower()
