"""Write pages as WARC 1.1 archives and read them in parallel using byte-range splits.

Each record is a separate gzip member, as in standard ``.warc.gz`` files. Reading needs no index:
each task scans its split for the gzip magic bytes, validates candidates by checking their headers
and terminators, and reads every record that starts in the split, even if it ends beyond it.
"""

import base64
import datetime as dt
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlehouse.llm.arrays import CHUNK_BYTES, iter_row_chunks
from candlehouse.llm.frames import PassthroughColumns, text_or_empty, compute_num_splits
from candlehouse.llm.shared_files import (
    create_file,
    create_empty_dir,
    open_file,
    task_file_name,
)
from candlehouse.sources.scratch import materialize

_RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, url string, date string, "
    "page_id long, refers_to long, payload_bytes long, payload_digest string, payload binary"
)
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_FORMAT_NAME = b"WARC/"
_VERSION = re.compile(_FORMAT_NAME + rb"\d+\.\d+\r\n")
# Standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 65_535
_INFLATE_BYTES = 8192
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)


class CorruptArchiveError(ValueError):
    """Raised when an archive contains bytes that are not part of a complete, valid record."""


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    fetched_at: dt.datetime = _EPOCH,
    min_revisit_bytes: int = 0,
) -> int:
    """Write one record per ``(page_id, url, html)`` row to a new directory and return the count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is stored
    as a response and the others as revisits that refer to it. Payloads are never truncated.

    Null ``html`` is written as empty, and a null ``url`` as ``about:blank``. A row with a null ID
    is always a response and never a revisit target. Duplicate rows each produce a record of the
    same type. Other columns are ignored, and empty input produces no files.
    """
    output_dir = create_empty_dir(pages.sparkSession, path)
    date = fetched_at.astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = PassthroughColumns(pages, "page_id", "url", "html").rows.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
        F.unhex(F.sha2(text_or_empty("html"), 256)).alias("content"),
    )
    # Materialize so Spark has size statistics for the originals and can split skewed join keys.
    originals = materialize(
        captures.where(
            F.isnotnull("page_id") & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("content")
        .agg(
            F.min(F.struct("page_id", "url")).alias("first"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    original = F.when(F.col("first.page_id") < F.col("page_id"), F.col("first"))
    with_originals = captures.join(originals, "content", "left").select(
        "page_id", "url", "payload", original.alias("original")
    )

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk in iter_row_chunks(batches, "payload")
        )
        if (first_row := next(rows, None)) is None:
            return
        location = f"{output_dir}/{task_file_name('.warc.gz')}"
        count = 0
        with create_file(location) as stream:
            for count, row in enumerate(chain([first_row], rows), start=1):
                record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{location}#{count}")
                stream.write(
                    zlib.compress(
                        _serialize_record(record_id, date, **row), wbits=_GZIP_FORMAT
                    )
                )
        yield pa.record_batch({"records": [count]})

    return (
        with_originals.mapInArrow(write_archive, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def read_warc(
    spark: SparkSession, path: str, *, split_bytes: int = 32 << 20
) -> DataFrame:
    """Read each ``.warc.gz`` record under ``path`` exactly once, regardless of ``split_bytes``.

    Returns ``file``, ``offset``, ``record_type``, ``record_id``, ``url``, ``date``, ``page_id``,
    ``refers_to`` (a page ID), ``payload_bytes``, ``payload_digest`` (base32 SHA-1) and ``payload``.
    A revisit has a null payload, with the size and digest of the original. Missing fields are
    null. A corrupt archive fails the job; no record is skipped silently.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = listing.select("path", "length").where("length > 0")
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes))
    splits = files.select("path", F.explode(starts).alias("start"))
    num_partitions = compute_num_splits(
        spark, files.agg(F.sum("length")).first()[0], max(split_bytes, CHUNK_BYTES)
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(split["path"]) as stream:
                reader = _ArchiveReader(split["path"], stream)
                for record in reader.owned(
                    split["start"], split["start"] + split_bytes
                ):
                    rows.append(_record_to_row(split["path"], record))
                    buffered_bytes += len(record.block) + record.end - record.start
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return splits.repartitionByRange(num_partitions, "path", "start").mapInArrow(
        read_splits, schema
    )


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialize_record(
    record_id: uuid.UUID,
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    original: dict | None,
) -> bytes:
    """Serialize a WARC record. Revisits keep the HTTP header with the omitted payload's size."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (len(payload), b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": quote(
                original["url"], safe=string.punctuation
            ),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


@dataclass(frozen=True)
class _Record:
    """A decoded WARC record and its byte range in the compressed archive."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class _ArchiveReader:
    """Buffered reader that locates and decodes the records in an open WARC file."""

    def __init__(self, name: str, stream: pa.NativeFile) -> None:
        self._name = name
        self._stream = stream
        self._size = stream.size()
        self._window_start, self._window = 0, b""

    def owned(self, start: int, end: int) -> Iterator[_Record]:
        """Yield the records that start in the byte range ``[start, end)``."""
        end = min(end, self._size)
        offset = (
            next(filter(self._is_boundary, self._magic(start, end)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < end and (record := self._decode(offset)):
            yield record
            offset = record.end
        # The next split applies the same check and would silently skip an invalid boundary.
        if not self._is_boundary(offset):
            raise CorruptArchiveError(
                f"{self._name} is damaged at or after byte {offset}"
            )

    def _magic(self, start: int, end: int) -> Iterator[int]:
        """Yield the offset of each gzip magic sequence that starts in ``[start, end)``."""
        for offset in range(start, end, _INFLATE_BYTES):
            data = self._read(
                offset, min(_INFLATE_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(_GZIP_MAGIC, data)
            )

    def _is_boundary(self, offset: int) -> bool:
        """Check whether ``offset`` is a record boundary by decoding consecutive records from it.

        A payload may be a nested archive whose gzip members deflate stored verbatim. Such false
        matches cannot continue for more than one stored block or reach the end of the file.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end and (record := self._decode(offset)):
            offset = record.end
        return offset >= lookahead_end

    def _decode(self, start: int) -> _Record | None:
        """Decode the gzip member at ``start``, or return None if it is not a valid WARC record.

        The header is parsed first, and its Content-Length limits further decompression. Members
        with non-WARC data or multiple records are therefore rejected without full decompression.
        """
        decompressor, content, end = (
            zlib.decompressobj(_GZIP_FORMAT),
            bytearray(),
            start,
        )

        def decompress_until(should_stop: Callable[[], bool]) -> None:
            nonlocal end
            while not (decompressor.eof or should_stop()) and (
                data := self._read(end, _INFLATE_BYTES)
            ):
                content.extend(decompressor.decompress(data))
                end += len(data) - len(decompressor.unused_data)

        try:
            decompress_until(
                lambda: _BLANK_LINE in content or not _may_start_record(content)
            )
            if not _VERSION.match(content):
                return None
            fields, body = _split_header(content)
            block_start, length = len(content) - len(body), _parse_int(
                fields.get("content-length")
            )
            if length is None or length < 0:
                return None
            block_end = block_start + length
            decompress_until(lambda: len(content) > block_end + len(_BLANK_LINE))
        except zlib.error:
            return None
        if not decompressor.eof or content[block_end:] != _BLANK_LINE:
            return None
        return _Record(
            start, end, fields, bytes(memoryview(content)[block_start:block_end])
        )

    def _read(self, offset: int, size: int) -> bytes:
        window_end = self._window_start + len(self._window)
        if offset < self._window_start or min(offset + size, self._size) > window_end:
            self._window_start, self._window = offset, self._stream.read_at(
                CHUNK_BYTES, offset
            )
        relative_offset = offset - self._window_start
        return self._window[relative_offset : relative_offset + size]


def _may_start_record(content: bytes) -> bool:
    return _FORMAT_NAME.startswith(content[: len(_FORMAT_NAME)])


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into header fields (keyed by lowercase name) and body."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _record_to_row(file: str, record: _Record) -> dict:
    """Convert a record to a row, computing size and digest from the stored payload if present."""
    fields = record.fields
    http_headers = {}
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_header(record.block)
    if fields.get("warc-type") == "revisit":
        declared_digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
        payload = None
        size = _parse_int(http_headers.get("content-length"))
        digest = declared_digest or None
    else:
        size = len(payload)
        digest = _payload_digest(payload)
    return {
        "file": file,
        "offset": record.start,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
