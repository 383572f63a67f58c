"""Test WARC round trips and byte-range reads. Pages and archives built here are synthetic."""

import base64
import gzip
import hashlib
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from candlehouse.llm import queries
from candlehouse.llm.warc import (
    CorruptArchiveError,
    _ArchiveReader,
    read_warc,
    write_warc,
)
from tests.helpers import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "page_id long, url string, html string"
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def brute_force_warc_summary(pages, min_bytes=0):
    first_id_by_payload, rows = {}, []
    for page_id, html in pages:
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        is_revisit = page_id not in (first_id, None) and len(payload) >= min_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = ("revisit", first_id) if is_revisit else ("response", None)
        rows.append((page_id, len(payload), digest, *type_and_ref))
    return rows


def member(payload):
    """Build a WARC record as an uncompressed gzip member, so the payload bytes appear verbatim."""
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        payload
    )
    return gzip.compress(header + payload + b"\r\n\r\n", compresslevel=0)


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_handles_nulls_long_pages_duplicate_rows_and_conflicting_columns(
    spark, tmp_path, min_bytes
):
    htmls = [
        *EDGE_CASE_TEXTS * 2,
        random_text(1, 600_000),
        "\r\n\r\nWARC/1.1\r\n\r\n",
        *["hot"] * 40,
    ]
    pages = [*enumerate(htmls), *[(100, "twice")] * 2, (None, "one")]
    urls = [None, "http://example.org/é x\r\nWARC-Type: forged"]
    df = table(
        spark,
        SCHEMA,
        [(i, urls[n % 2], html) for n, (i, html) in enumerate(pages)][::-1],
    )
    df = with_conflicting_columns(df, "payload", "first", "content")
    assert write_warc(df, str(tmp_path / "a b"), min_revisit_bytes=min_bytes) == len(
        pages
    )

    records = read_warc(spark, str(tmp_path / "a b"), split_bytes=5000).toArrow()
    assert collect_sorted(records, *SUMMARY_COLUMNS) == brute_force_warc_summary(
        pages, min_bytes
    )
    for page_id, record_type, payload in collect_sorted(
        records, "page_id", "record_type", "payload"
    ):
        assert payload == (
            None if record_type == "revisit" else (dict(pages)[page_id] or "").encode()
        )


def test_each_record_is_read_once_when_payloads_contain_false_boundaries(
    spark, tmp_path
):
    rng = random.Random(7)
    nested = b"".join(member(rng.randbytes(300)) for _ in range(400))
    payloads = [
        b"\x1f\x8b\x08" * 50,
        gzip.compress(b"no record"),
        nested,
        b"",
        member(b"inner"),
    ]
    payloads += [rng.randbytes(size) for size in range(0, 3000, 100)] + [
        member(b"last")
    ]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(map(member, payloads)))
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    for split_bytes in (len(member(payloads[0])), 4097, 10**9):
        records = read_warc(spark, str(tmp_path), split_bytes=split_bytes)
        assert [
            payload for _, payload in collect_sorted(records, "offset", "payload")
        ] == payloads


@pytest.mark.parametrize("place", [0, 100_000, -3])
def test_read_fails_on_corrupt_archive(spark, tmp_path, place):
    # Deliberately corrupt the archive.
    data = bytearray(b"".join(member(bytes(1000)) for _ in range(200)))
    data[place] ^= 0xFF
    (tmp_path / "bad.warc.gz").write_bytes(data)
    with pytest.raises(PythonException, match="CorruptArchiveError"):
        read_warc(spark, str(tmp_path), split_bytes=9000).collect()


@pytest.mark.parametrize(
    "opening", [b"no record", gzip.decompress(member(b"first of many"))]
)
def test_large_member_without_exactly_one_record_is_rejected_with_bounded_memory(
    opening,
):
    stream = pa.BufferReader(gzip.compress(opening + bytes(100 << 20), compresslevel=1))
    tracemalloc.start()
    try:
        with pytest.raises(CorruptArchiveError):
            list(_ArchiveReader("whole.warc.gz", stream).owned(0, stream.size()))
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()


def test_header_can_span_multiple_reads(spark, tmp_path):
    url = f"http://example.org/{random.Random(8).randbytes(50_000).hex()}"
    write_warc(table(spark, SCHEMA, [(1, url, "page")]), str(tmp_path))
    records = read_warc(spark, str(tmp_path), split_bytes=5000)
    assert collect_sorted(records, "url", "payload") == [(url, b"page")]


def test_empty_input(spark, tmp_path):
    assert write_warc(table(spark, SCHEMA, []), str(tmp_path / "none")) == 0
    assert read_warc(spark, str(tmp_path / "none")).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    pages = collect_sorted(
        queries.read_table(spark, data_dir, "pages"), "page_id", "html"
    )
    assert collect_sorted(
        queries.warc_round_trip(spark, data_dir)
    ) == brute_force_warc_summary(pages)
