"""WARC read/write tests. All pages and archives are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import io
import struct
import zlib

import pytest
import zstandard
from pyspark.errors import PythonException

from holdfast.llm.http_messages import decode_payload
from holdfast.llm.warc import extract_pages, read_archives, write_archives
from holdfast.llm.warc_format import (
    DICTIONARY_MAGIC,
    Record,
    decode_archive,
    encode_archive,
)
from holdfast.sources.tables import create_local_table
from tests.llm.support import collect_by_id, make_dirty_table

PAGE_COLUMNS = "page_id bigint, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2020-01-01T00:00:00Z",
}
VALID_RECORD = Record(HEADERS, b"hello").to_bytes()
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNKED_BODY = b"2;note=x\r\nhe\r\n3\r\nllo\r\n0\r\n\r\n"


def make_response_record(block, record_id=1, extra=None):
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:x:{record_id}>",
        "Content-Type": "application/http",
    }
    return Record(HEADERS | response_headers | (extra or {}), block).to_bytes()


def decode_blocks_or_errors(archive):
    return [
        item.block if isinstance(item, Record) else str(item)
        for _, item in decode_archive(io.BytesIO(archive))
    ]


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 0], ids=["whole", "streamed"])
def test_round_trip_preserves_pages_and_writes_duplicates_as_revisits(
    spark, tmp_path, whole_file_bytes
):
    htmls = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "s" * 99,
        "s" * 99,
        "\r\n\r\nWARC/1.1\r\n\r\n\x00",
        "z" * 3_000_000,
    ]
    htmls += [f"<p>Page {i}, which says {i**7}.</p>" * 5 for i in range(300)] + [
        "é" * 50
    ] * 150
    rows = [
        (page_id, "http://x/a b\r\nWARC-Type: y" if page_id else None, html)
        for page_id, html in enumerate(htmls)
    ]
    path = str(tmp_path / "my archives")
    write_archives(
        make_dirty_table(create_local_table(spark, rows, PAGE_COLUMNS), "page_id"),
        path,
        archive_bytes=50_000,
    )

    records_df = read_archives(spark, path, whole_file_bytes=whole_file_bytes).drop(
        "file", "offset", "record_type"
    )
    records_by_id = collect_by_id(
        records_df,
        "payload",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "target_uri",
    )
    assert len(records_by_id) == len(rows)
    for page_id, html in enumerate(htmls):
        payload = (html or "").encode()
        is_revisit = html == htmls[2] and page_id > 2
        assert records_by_id[f"<urn:page:{page_id}>"] == (
            None if is_revisit else payload,
            len(payload),
            f"sha256:{hashlib.sha256(payload).hexdigest()}",
            "<urn:page:2>" if is_revisit else None,
            "http://x/a%20b%0D%0AWARC-Type:%20y" if page_id else "about:blank",
        )


def test_written_archive_is_readable_by_zstandard_with_embedded_dictionary(
    spark, tmp_path
):
    pages_df = spark.range(200, numPartitions=1).selectExpr(
        "id AS page_id", "'u' AS url", "repeat(id, 9) AS html"
    )
    write_archives(pages_df, str(tmp_path / "out"))
    (archive,) = (file.read_bytes() for file in (tmp_path / "out").glob("*.warc.zst"))
    magic, length = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + length])
    )
    content = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(archive, read_across_frames=True)
        .read()
    )
    assert magic == DICTIONARY_MAGIC
    assert content.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 200


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(create_local_table(spark, [], PAGE_COLUMNS), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).count() == 0


def test_reads_archives_with_uncompressed_or_no_dictionary():
    records = [Record(HEADERS, b"%d" % i**9).to_bytes() for i in range(200)]
    dictionary = zstandard.train_dictionary(1024, records)
    dictionary_frame = (
        struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary.as_bytes()
    )
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(VALID_RECORD)
    assert (
        decode_blocks_or_errors(dictionary_frame + frame)
        == decode_blocks_or_errors(encode_archive([VALID_RECORD]))
        == [b"hello"]
    )
    assert "ictionary" in decode_blocks_or_errors(frame)[0]


@pytest.mark.parametrize(
    ("frame", "complaint"),
    [
        (zstandard.compress(VALID_RECORD.replace(b"WARC/1.1", b"WARC/9")), "version"),
        (zstandard.compress(VALID_RECORD.replace(b"WARC-Date", b"Date")), "warc-date"),
        (
            zstandard.compress(VALID_RECORD.replace(b"2020-01-01T", b"noon ")),
            "Not a WARC date",
        ),
        (
            zstandard.compress(
                make_response_record(
                    CHUNKED_HEADERS + CHUNKED_BODY,
                    extra={"WARC-Payload-Digest": "md5:00"},
                )
            ),
            "digest",
        ),
        (
            zstandard.compress(VALID_RECORD.replace(b"Length: 5", b"Length: 4")),
            "Content-Length",
        ),
        (zstandard.compress(VALID_RECORD + VALID_RECORD), "Content-Length"),
        (
            zstandard.compress(
                Record(HEADERS | {"WARC-Block-Digest": "sha1:AAAA"}, b"").to_bytes()
            ),
            "digest",
        ),
        (
            zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)[:-4]
            + b"oops",
            "checksum",
        ),
    ],
)
def test_reports_corrupt_record_and_continues_reading(frame, complaint):
    error, next_block = decode_blocks_or_errors(
        frame + zstandard.compress(VALID_RECORD)
    )
    assert complaint in error and next_block == b"hello"


def test_truncated_archive_raises_if_strict_and_returns_error_row_otherwise(
    spark, tmp_path
):
    frame = zstandard.compress(VALID_RECORD)
    assert all(
        "unreadable" in decode_blocks_or_errors(frame[:length])[0]
        for length in range(1, len(frame))
    )
    (tmp_path / "cut.warc.zst").write_bytes(frame + frame[:-3])
    valid_row, error_row = read_archives(spark, str(tmp_path), strict=False).collect()
    assert (valid_row.payload, valid_row.error, error_row.offset) == (
        b"hello",
        None,
        len(frame),
    )
    with pytest.raises(PythonException, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("block", "extra", "digested", "payload"),
    [
        (CHUNKED_HEADERS + CHUNKED_BODY, {}, b"hello", b"hello"),
        (CHUNKED_HEADERS + CHUNKED_BODY, {}, CHUNKED_BODY, b"hello"),
        (CHUNKED_HEADERS + b"hello", {}, b"hello", b"hello"),
        (b"HTTP/1.0 200 OK\nServer: old\n\nhello", {}, b"hello", b"hello"),
        (b"HTTP/1.1 200 OK\r\n\r\nhel", {"WARC-Truncated": "length"}, b"hello", b"hel"),
        (b"HTTP/1.1 200 OK\r\n\r\nhel", {"WARC-Segment-Number": "1"}, b"hello", b"hel"),
    ],
    ids=[
        "chunked",
        "digest of the chunks",
        "already joined",
        "bare line feeds",
        "truncated",
        "first segment",
    ],
)
def test_valid_records_from_other_crawlers_pass_digest_validation(
    block, extra, digested, payload
):
    digest_header = {
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(digested).hexdigest()}"
    }
    assert (
        Record.parse(
            make_response_record(block, extra=extra | digest_header)
        ).message.payload
        == payload
    )


@pytest.mark.parametrize(
    ("payload", "content_type", "encoding", "text"),
    [
        (gzip.compress("é".encode()), None, "GZIP", "é"),
        (
            zlib.compress("да".encode("koi8-r")),
            "text/html; charset=KOI8-R",
            "deflate",
            "да",
        ),
        (
            zstandard.compress(b"<meta charset='latin1'>\x80"),
            "text/html",
            "zstd",
            "<meta charset='latin1'>€",
        ),
        ("é".encode("utf-16"), "text/html; charset=utf-8", None, "é"),
        (b"a\xff", "text/html; charset=hex", None, "a\ufffd"),
        (b"plain", None, "gzip", None),
        (b"plain", None, "unheard-of", None),
        (gzip.compress(b"x" * 101), None, "gzip", None),
    ],
    ids=[
        "gzip",
        "stated charset",
        "own charset",
        "byte order mark",
        "no charset",
        "broken",
        "unknown",
        "too large",
    ],
)
def test_decode_payload_decompresses_and_detects_charset(
    payload, content_type, encoding, text
):
    assert decode_payload(payload, content_type, encoding, max_bytes=100) == text


def test_extract_pages_returns_html_responses_and_their_revisits(spark, tmp_path):
    page = make_response_record(
        b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n"
        + gzip.compress("<p>é".encode()),
        1,
    )
    records = [
        page,
        page,
        make_response_record(
            b"", 2, {"WARC-Type": "revisit", "WARC-Refers-To": "<urn:x:1>"}
        ),
        make_response_record(
            b"", 3, {"WARC-Type": "revisit", "WARC-Refers-To": "<urn:x:lost>"}
        ),
        make_response_record(b"HTTP/1.1 200 OK\r\nContent-Type: Text/HTML\r\n\r\n", 4),
        make_response_record(b"HTTP/1.1 404 Not Found\r\n\r\n<p>gone", 5),
        make_response_record(
            b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG", 6
        ),
        make_response_record(
            b"example.org. 60 IN A 192.0.2.1", 7, {"Content-Type": "text/dns"}
        ),
        VALID_RECORD,
    ]
    (tmp_path / "crawl.warc.zst").write_bytes(encode_archive(records))
    records_df = read_archives(spark, str(tmp_path))
    pages = extract_pages(records_df).orderBy("record_id").collect()
    assert [row.html for row in pages] == ["<p>é", "<p>é", "<p>é", None, ""]
    assert extract_pages(records_df.limit(0)).count() == 0
