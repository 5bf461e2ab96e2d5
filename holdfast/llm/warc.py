"""Read and write Zstandard WARC archives, storing duplicate payloads as revisit records."""

import io
import struct
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.corpus import deduplicate_by_id
from holdfast.llm.http_messages import decode_payload
from holdfast.llm.warc_format import (
    MAX_RECORD_BYTES,
    SKIPPABLE_MAGIC,
    CorruptArchiveError,
    Record,
    decode_archive,
    encode_archive,
)
from holdfast.llm.words import SLICE_BYTES, rebatch_by_text_size
from holdfast.operators.joins import lookup_join, broadcast_if_small
from holdfast.operators.partitioning import salted_join
from holdfast.session import map_concurrently, get_shuffle_partitions
from holdfast.sources.folders import Folder
from holdfast.sources.scratch import checkpoint_table, materialise_as_parquet

EXTENSION = ".warc.zst"
RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, target_uri string, date string, "
    "refers_to string, status int, content_type string, content_encoding string, "
    "payload_digest string, payload_bytes bigint, payload binary, error string"
)
PAGE_SCHEMA = "record_id string, url string, date string, refers_to string, html binary"
RECORD_ID = "<urn:page:{}>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MIN_REVISIT_BYTES = 100
# Target uncompressed size of an archive.
ARCHIVE_BYTES = 32 << 20
# Spark loads archives up to this size into memory. Larger ones are streamed from any file system PyArrow supports.
WHOLE_FILE_BYTES = 64 << 20

# Spark's text writer provides atomic commits on every file system, but appends a line feed to each value. Each archive
# therefore ends with the header of a one-byte skippable frame, so decoders skip the line feed as that frame's content.
LINE_FEED_FRAME = struct.pack("<II", SKIPPABLE_MAGIC, 1)


def write_archives(
    pages: DataFrame,
    path: str,
    date: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to the new folder `path`, dated `date` (default: now).

    The payload is the UTF-8 html, or empty if html is null. Payloads of at least `min_revisit_bytes` are deduplicated:
    the lowest page_id is written as a response and the rest as revisits. A null url becomes `about:blank`, and
    characters that are invalid in a header are percent-encoded. Rows are deduplicated by `page_id`, rows with a null
    `page_id` are dropped, and other columns are ignored.
    """
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id"
    ).selectExpr(
        "page_id",
        "binary(coalesce(url, 'about:blank')) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    candidates = checkpoint_table(
        pages.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    originals = candidates.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        candidates, originals.where("copies > 1"), ["digest"], "page_id", "inner"
    )
    revisits = broadcast_if_small(
        duplicates.where("page_id != refers_to").select("page_id", "refers_to")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in rebatch_by_text_size(batches, "payload")
            for row in batch.to_pylist()
        )
        records = (_build_page_record(timestamp, **row).to_bytes() for row in rows)
        for chunk in _batch_by_size(
            ((record, len(record)) for record in records), archive_bytes
        ):
            yield pa.record_batch(
                {"archive": [encode_archive(chunk) + LINE_FEED_FRAME]}
            )

    archives = pages.join(revisits, "page_id", "left").mapInArrow(
        encode_partition, "archive binary"
    )
    archives.selectExpr("string(archive)").write.option("maxRecordsPerFile", 1).text(
        path, "none", lineSep="\n"
    )
    folder = Folder(pages.sparkSession, path)
    part_files = [name for name in folder.children() if name.endswith(".txt")]
    map_concurrently(
        pages.sparkSession,
        lambda name: folder.rename(name, name.removesuffix(".txt") + EXTENSION),
        part_files,
    )


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Recursively read the `.warc.zst` files at `path`, returning one `RECORD_SCHEMA` row per record.

    Chunked transfer encoding is removed from `payload`, but its `content_encoding` is not decoded. Revisits have a null
    payload and take `payload_bytes` from the HTTP Content-Length. If `strict`, a corrupt record fails the job.
    Otherwise it produces a row with only `file`, `offset` and `error` set, and reading continues.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            file
            for batch in batches
            for file in zip(batch["path"].to_pylist(), batch["content"])
        )
        rows = (
            row
            for uri, content in files
            for row in _read_archive_rows(uri, content.as_py(), strict)
        )
        for chunk in _batch_by_size(
            ((row, 512 + len(row.get("payload") or b"")) for row in rows), SLICE_BYTES
        ):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{EXTENSION}", recursiveFileLookup=True
    )
    is_small = F.col("length") <= whole_file_bytes
    large_files = (
        files.where(~is_small)
        .selectExpr("path", "binary(NULL) AS content")
        .repartition(get_shuffle_partitions(spark))
    )
    return (
        files.where(is_small)
        .select("path", "content")
        .union(large_files)
        .mapInArrow(decode_partition, schema)
    )


def extract_pages(records: DataFrame) -> DataFrame:
    """Extract the `record_id`, `url`, `date` and decoded `html` of each web page from `RECORD_SCHEMA` rows.

    A page is a response or revisit with status 200 and an HTML content type; either may also be null. Revisits take the
    html of the referenced record. The html is null if that record is missing or the payload cannot be decompressed.
    """
    schema = StructType.fromDDL(PAGE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (_decode_page(row) for batch in batches for row in batch.to_pylist())
        for chunk in _batch_by_size(
            ((page, 512 + len(page["html"] or b"")) for page in pages), SLICE_BYTES
        ):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    fetched = records.where(
        "record_type IN ('response', 'revisit') AND coalesce(status, 200) = 200"
    )
    pages = materialise_as_parquet(
        fetched.where("coalesce(content_type, 'html') ILIKE '%html%'").mapInArrow(
            decode_partition, schema
        )
    )
    responses = pages.where("refers_to IS NULL")
    revisits = pages.where("refers_to IS NOT NULL").drop("html")
    referenced_ids = broadcast_if_small(revisits.select("refers_to").distinct())
    originals = responses.selectExpr("record_id AS refers_to", "html").join(
        referenced_ids, "refers_to", "left_semi"
    )
    originals = originals.groupBy("refers_to").agg(F.max("html").alias("html"))
    resolved = responses.unionByName(
        salted_join(revisits, originals, ["refers_to"], "record_id", "left")
    )
    return resolved.selectExpr("record_id", "url", "date", "string(html) AS html")


def _decode_page(record: dict) -> dict:
    page = {
        "record_id": record["record_id"],
        "url": record["target_uri"],
        "date": record["date"],
        "html": None,
    }
    if record["record_type"] == "revisit":
        return page | {"refers_to": record["refers_to"]}
    text = decode_payload(
        record["payload"],
        record["content_type"],
        record["content_encoding"],
        MAX_RECORD_BYTES,
    )
    return page if text is None else page | {"html": text.encode(errors="replace")}


def _build_page_record(
    timestamp: str,
    page_id: int,
    url: bytes,
    payload: bytes,
    digest: str,
    refers_to: int | None,
) -> Record:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": RECORD_ID.format(page_id),
        "WARC-Date": timestamp,
        "WARC-Target-URI": quote(url, safe="%:/?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if refers_to is None:
        return Record(headers, http_headers + payload)
    revisit = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": RECORD_ID.format(refers_to),
    }
    return Record(headers | revisit, http_headers)


def _read_archive_rows(uri: str, content: bytes | None, strict: bool) -> Iterator[dict]:
    with io.BytesIO(content) if content is not None else _open(uri) as stream:
        for offset, record in decode_archive(stream):
            if isinstance(record, Record):
                yield {"file": uri, "offset": offset, **_record_to_row(record)}
            elif strict:
                raise CorruptArchiveError(f"{uri} at byte {offset}: {record}")
            else:
                yield {"file": uri, "offset": offset, "error": str(record)}


def _open(uri: str) -> io.BufferedReader:
    file_system, path = FileSystem.from_uri(quote(uri, safe=":/@"))
    return io.BufferedReader(file_system.open_input_file(path), SLICE_BYTES)


def _record_to_row(record: Record) -> dict:
    headers = record.headers
    http_headers = record.message.headers
    payload = record.message.payload
    length = len(payload)
    if headers["warc-type"] == "revisit":
        content_length = http_headers.get("content-length", "")
        payload = None
        length = (
            int(content_length)
            if content_length.isdecimal() and len(content_length) < 19
            else None
        )
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "target_uri": headers.get("warc-target-uri"),
        "date": headers["warc-date"],
        "refers_to": headers.get("warc-refers-to"),
        "status": record.message.status,
        "content_type": http_headers.get("content-type"),
        "content_encoding": http_headers.get("content-encoding"),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload_bytes": length,
        "payload": payload,
    }


def _batch_by_size[T](
    sized_items: Iterable[tuple[T, int]], target_size: int
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding each batch once its total size reaches or exceeds `target_size`."""
    batch, total_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        if (total_size := total_size + size) >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch
