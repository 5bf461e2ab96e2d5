"""Zstandard WARC 1.1 format: an optional dictionary in a leading skippable frame, then one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

import zstandard

from holdfast.errors import HoldfastError
from holdfast.llm.http_messages import Message, parse_header_block

# Magic numbers from RFC 8878, plus that of the skippable frame the WARC convention reserves for the dictionary.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
VERSIONS = (b"WARC/1.0", b"WARC/1.1")
MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
# These headers mark a partial payload, which cannot be checked against the digest of the full payload.
PARTIAL_HEADERS = ("warc-truncated", "warc-segment-number")
BLANK_LINE = b"\r\n\r\n"

DICTIONARY_BYTES = 32 << 10
# Reject larger frames to avoid running an executor out of memory.
MAX_RECORD_BYTES = 256 << 20


class CorruptArchiveError(HoldfastError):
    """Raised when an archive or one of its records is malformed."""


@dataclass(frozen=True)
class Record:
    """A WARC record. Header names are lowercased on parsing."""

    headers: Mapping[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        lines = [
            f"{name}: {value}"
            for name, value in {
                **self.headers,
                "Content-Length": len(self.block),
            }.items()
        ]
        return (
            "\r\n".join(["WARC/1.1", *lines]).encode()
            + BLANK_LINE
            + self.block
            + BLANK_LINE
        )

    @classmethod
    def parse(cls, content: bytes) -> "Record":
        """Parse exactly one record, validating its version, mandatory headers, date, length and digests."""
        header_block, _, rest = content.partition(BLANK_LINE)
        version, headers = parse_header_block(header_block)
        if version not in VERSIONS:
            raise CorruptArchiveError(f"Not a WARC version: {version[:20]!r}")
        if missing := [name for name in MANDATORY_HEADERS if not headers.get(name)]:
            raise CorruptArchiveError(f"Missing headers: {', '.join(missing)}")
        if not DATE.fullmatch(headers["warc-date"]):
            raise CorruptArchiveError(f"Not a WARC date: {headers['warc-date'][:40]}")
        if not rest.endswith(BLANK_LINE) or headers["content-length"].lstrip(
            "0"
        ) != str(len(rest) - 4).lstrip("0"):
            raise CorruptArchiveError(
                f"Content-Length {headers['content-length'][:20]} does not match the block"
            )
        record = cls(headers, rest[:-4])
        _check_digest(headers.get("warc-block-digest"), record.block)
        if headers["warc-type"] != "revisit" and headers.keys().isdisjoint(
            PARTIAL_HEADERS
        ):
            # Crawlers may compute the digest before or after removing chunked transfer encoding.
            _check_digest(
                headers.get("warc-payload-digest"),
                record.message.payload,
                record.message.body,
            )
        return record

    @cached_property
    def message(self) -> Message:
        """The block parsed as an HTTP message. A non-HTTP block is wrapped as a body with the record's content type."""
        content_type = self.headers.get("content-type", "")
        if content_type.lower().startswith("application/http"):
            return Message.parse(self.block)
        return Message(
            None, {"content-type": content_type} if content_type else {}, self.block
        )


def encode_archive(records: Sequence[bytes], max_samples: int = 512) -> bytes:
    """Compress records with a dictionary trained on a sample, or without one if there are too few to train on."""
    try:
        samples = [
            record[:DICTIONARY_BYTES]
            for record in records[:: -(-len(records) // max_samples)]
        ]
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=512, d=8, level=3
        )
    except zstandard.ZstdError:
        dictionary = None
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    dict_bytes = zstandard.compress(dictionary.as_bytes()) if dictionary else b""
    dict_frame = (
        struct.pack("<II", DICTIONARY_MAGIC, len(dict_bytes)) + dict_bytes
        if dict_bytes
        else b""
    )
    return b"".join([dict_frame, *map(compress, records)])


def decode_archive(
    stream: BinaryIO,
) -> Iterator[tuple[int, Record | CorruptArchiveError]]:
    """Yield (offset, record), or (offset, error) for a corrupt record. Only one record is in memory at a time.

    Frame blocks are length-prefixed, so reading continues past a corrupt record. It stops at the first framing error.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := stream.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic == FRAME_MAGIC:
                frame = _read_frame(magic_bytes, stream)
                try:
                    yield offset, Record.parse(_decompress(frame, decompressor))
                except CorruptArchiveError as error:
                    yield offset, error
            elif magic & ~0xF == SKIPPABLE_MAGIC:
                content = _read_exact(
                    stream, int.from_bytes(_read_exact(stream, 4), "little")
                )
                if magic == DICTIONARY_MAGIC:
                    decompressor = _build_decompressor(content)
            else:
                raise CorruptArchiveError("Not a Zstandard frame")
            offset = stream.tell()
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        yield offset, CorruptArchiveError(
            f"The rest of the archive is unreadable: {error}"
        )


def _build_decompressor(dict_bytes: bytes) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dict_bytes[:4], "little") == FRAME_MAGIC:
        dict_bytes = _decompress(dict_bytes, zstandard.ZstdDecompressor())
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_bytes))


def _read_frame(magic_bytes: bytes, stream: BinaryIO) -> bytearray:
    frame = bytearray(magic_bytes + _read_exact(stream, 1))
    frame += _read_exact(stream, zstandard.frame_header_size(frame) - len(frame))
    is_last = False
    while not is_last:
        header = int.from_bytes(header_bytes := _read_exact(stream, 3), "little")
        is_last = header & 1
        is_rle_block = header >> 1 & 3 == 1
        frame += header_bytes + _read_exact(stream, 1 if is_rle_block else header >> 3)
        if len(frame) > MAX_RECORD_BYTES:
            raise CorruptArchiveError("A frame is too large")
    return frame + _read_exact(
        stream, 4 * zstandard.get_frame_parameters(frame).has_checksum
    )


def _decompress(frame: bytes, decompressor: zstandard.ZstdDecompressor) -> bytes:
    chunks, size = [], 0
    try:
        for chunk in decompressor.read_to_iter(frame):
            chunks.append(chunk)
            if (size := size + len(chunk)) > MAX_RECORD_BYTES:
                raise CorruptArchiveError("A record is too large")
    except zstandard.ZstdError as error:
        raise CorruptArchiveError(str(error)) from error
    return b"".join(chunks)


def _read_exact(stream: BinaryIO, length: int) -> bytes:
    content = stream.read(min(length, MAX_RECORD_BYTES))
    if len(content) < length:
        raise CorruptArchiveError("A frame is cut off")
    return content


def _check_digest(expected: str | None, *candidates: bytes) -> None:
    """Raise unless a candidate matches the `algorithm:value` digest (hex or Base32). Skip unknown algorithms."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digests = (hashlib.new(algorithm, content).digest() for content in candidates)
        encoded = (
            text
            for digest in digests
            for text in (digest.hex(), base64.b32encode(digest).decode().lower())
        )
        if not any(value.rstrip("=") == text.rstrip("=") for text in encoded):
            raise CorruptArchiveError(f"The {algorithm} digest does not match")
