"""Parse HTTP messages in WARC records, handling chunked transfer encoding, compression and charset detection."""

import codecs
import re
import zlib
from dataclasses import dataclass

import zstandard

HEADER_END = re.compile(rb"\n\r?\n")
FOLDED_LINE = re.compile(rb"\r?\n[ \t]")
STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})\b")
CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")

CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
# HTML must declare its charset within this many bytes of the start of the document.
DECLARATION_BYTES = 1024
BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode pages with these charset labels as Windows-1252.
WESTERN_CHARSETS = {"ascii", "iso8859-1"}
# Tells zlib to auto-detect a zlib or gzip header.
ZLIB_OR_GZIP_WBITS = 32 + zlib.MAX_WBITS


@dataclass(frozen=True)
class Message:
    """An HTTP message with lowercase header names and the raw `body`. `status` is None for requests."""

    status: int | None
    headers: dict[str, str]
    body: bytes

    @classmethod
    def parse(cls, block: bytes) -> "Message":
        header_block, *body = HEADER_END.split(block, maxsplit=1)
        start_line, headers = parse_header_block(header_block)
        status_match = STATUS_LINE.match(start_line)
        return cls(
            int(status_match[1]) if status_match else None, headers, b"".join(body)
        )

    @property
    def payload(self) -> bytes:
        """The body with chunked transfer encoding removed.

        Some crawlers dechunk the body but keep the Transfer-Encoding header, so an unchunked body is returned as is.
        """
        if "chunked" not in self.headers.get(
            "transfer-encoding", ""
        ).lower() or not CHUNK_SIZE.match(self.body):
            return self.body
        chunks, offset = [], 0
        while (size_match := CHUNK_SIZE.match(self.body, offset)) and (
            size := int(size_match[1], 16)
        ):
            offset = size_match.end() + size
            chunks.append(self.body[size_match.end() : offset])
        return b"".join(chunks)


def parse_header_block(header_block: bytes) -> tuple[bytes, dict[str, str]]:
    """Parse a WARC or HTTP header block into its start line and fields, unfolding continuation lines."""
    start_line, *lines = FOLDED_LINE.sub(b" ", header_block).splitlines() or [b""]
    fields = (line.decode(errors="replace").partition(":") for line in lines)
    return start_line, {
        name.strip().lower(): value.strip() for name, _, value in fields
    }


def decode_payload(
    payload: bytes,
    content_type: str | None,
    content_encoding: str | None,
    max_bytes: int,
) -> str | None:
    """Decompress a payload and decode it to text.

    Return None if the content encoding is unsupported, the compressed data is corrupt or the decompressed size exceeds
    `max_bytes`. The charset comes from the byte order mark, the content type or the page's own declaration, in that
    order, and defaults to UTF-8.
    """
    content = _decompress_payload(
        payload, (content_encoding or "identity").lower(), max_bytes + 1
    )
    if content is None or len(content) > max_bytes:
        return None
    bom_charsets = [
        charset for bom, charset in BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    declared_charsets = CHARSET.findall(
        (content_type or "").encode()
    ) + CHARSET.findall(content[:DECLARATION_BYTES])
    for charset in bom_charsets + [label.decode() for label in declared_charsets]:
        try:
            return content.decode(
                (
                    "cp1252"
                    if codecs.lookup(charset).name in WESTERN_CHARSETS
                    else charset
                ),
                "replace",
            )
        except (LookupError, UnicodeError):
            continue
    return content.decode(errors="replace")


def _decompress_payload(payload: bytes, encoding: str, limit: int) -> bytes | None:
    try:
        if encoding in ("gzip", "x-gzip", "deflate"):
            return zlib.decompressobj(ZLIB_OR_GZIP_WBITS).decompress(payload, limit)
        if encoding == "zstd":
            return zstandard.ZstdDecompressor().stream_reader(payload).read(limit)
    except (zlib.error, zstandard.ZstdError):
        return None
    return payload if encoding == "identity" else None
