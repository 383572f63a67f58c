"""Store token IDs as length-delimited records, with a separate offset index for shuffled reads.

Dataset directory layout::

    records/part-00000000.records   documents sorted by ascending doc_id across files
    index/                          Parquet: doc_id, shard, offset, size, n_tokens, tokens_before
    shards/                         Parquet: shard, first_token; written last as a commit marker

Records use TFRecord framing, all little-endian: the payload length (8 bytes), the length's masked
CRC-32C (4), the payload, and its masked CRC-32C (4). A payload contains the doc_id (8), its
validity flag (1), the token ID width in bytes (1), and the token IDs.
"""

import struct
from collections.abc import Iterator, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlehouse.llm.arrays import sizes_to_offsets, iter_row_chunks, slices_by_size
from candlehouse.llm.checksums import Crc32c
from candlehouse.llm.crowds import rank_within_hot_keys
from candlehouse.llm.frames import PassthroughColumns, broadcast, compute_num_splits
from candlehouse.llm.shared_files import (
    create_file,
    create_empty_dir,
    open_file,
    task_file_name,
)
from candlehouse.llm.token_encoder import TokenEncoder
from candlehouse.sources.files import qualify_path

_HEADER_FORMAT = "<q?B"
_INDEX_SCHEMA = "doc_id long, shard string, offset long, size long, n_tokens long, tokens_before long"
_ENCODE_BYTES = 4 << 20
_TASK_BYTES = 128 << 20
# Above this count, duplicate rows may be split across shards. Records and `start` are unaffected.
_HOT_KEY_THRESHOLD = 256


class CorruptRecordError(ValueError):
    """Raised when a record's length or checksums don't match its content."""


def write_token_records(
    docs: DataFrame,
    path: str,
    encoder: TokenEncoder,
    eos_id: int,
    *,
    shards: int | None = None,
) -> None:
    """Tokenize each ``text`` in full, append ``eos_id``, and write a new dataset to ``path``.

    Each row becomes one record. A null or empty text produces only the EOS token. Rows with the
    same ID are ordered by text hash, null IDs sort last, and other columns are ignored. Empty input
    produces an empty dataset. If ``shards`` is unset, Spark's default shuffle partitioning applies.
    """
    spark = docs.sparkSession
    output_dir = create_empty_dir(spark, path)
    eos_bytes = np.array([eos_id], encoder.id_type).tobytes()
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = broadcast(spark, encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_row_chunks(batches, "text", limit=_ENCODE_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        shard = task_file_name(".records")
        checksums = Crc32c()
        tokens_written = 0
        with create_file(f"{output_dir}/records/{shard}") as stream:
            for chunk in chain([first_chunk], chunks):
                encoded = broadcast_encoder.value.encode(chunk["text"])
                payloads = [
                    struct.pack(
                        _HEADER_FORMAT, doc_id or 0, doc_id is not None, len(eos_bytes)
                    )
                    + ids
                    + eos_bytes
                    for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encoded)
                ]
                records = frame(payloads, checksums)
                sizes = np.array([len(record) for record in records])
                token_counts = np.array(
                    [len(ids) // len(eos_bytes) + 1 for ids in encoded]
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "shard": pa.repeat(shard, len(chunk)),
                        "offset": stream.tell() + sizes_to_offsets(sizes)[:-1],
                        "size": sizes,
                        "n_tokens": token_counts,
                        "tokens_before": tokens_written
                        + sizes_to_offsets(token_counts)[:-1],
                    }
                )
                stream.write(b"".join(records))
                tokens_written += token_counts.sum()

    texts = PassthroughColumns(docs, "doc_id", "text").rows.select(
        F.col("doc_id").cast("long"), "text"
    )
    texts = rank_within_hot_keys(
        texts, "doc_id", [F.xxhash64("text")], _HOT_KEY_THRESHOLD
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), F.col("place")]
    partitioned = texts.repartitionByRange(*([shards] if shards else []), *sort_keys)
    index = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_shard, _INDEX_SCHEMA
    )
    index.write.parquet(f"{output_dir}/index")

    # An unpartitioned window is safe here because there is only one row per shard.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = (
        _read_raw_index(spark, output_dir)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    first_token = F.coalesce(F.sum("tokens").over(preceding_shards), F.lit(0))
    totals.select("shard", first_token.alias("first_token")).write.parquet(
        f"{output_dir}/shards"
    )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's file location and global token offset (``start``)."""
    index = _read_raw_index(spark, path).join(
        spark.read.parquet(f"{path}/shards"), "shard"
    )
    start = F.col("first_token") + F.col("tokens_before")
    return index.select(
        "doc_id", "shard", "offset", "size", "n_tokens", start.alias("start")
    )


def read_token_records(
    spark: SparkSession, path: str, *, shuffle_seed: int | None = None
) -> DataFrame:
    """Read and verify all records, returning ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, regardless of the stored width. If
    ``shuffle_seed`` is set, records are returned in a random order determined only by the seed.
    Only the index is shuffled; each record is fetched by its offset.
    """
    dataset_dir = qualify_path(spark, path)
    index = read_token_index(spark, path)
    num_partitions = compute_num_splits(
        spark, _read_raw_index(spark, path).agg(F.sum("size")).first()[0], _TASK_BYTES
    )
    sort_key = (
        F.col("start")
        if shuffle_seed is None
        else F.xxhash64(F.lit(shuffle_seed), "start")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        checksums = Crc32c()
        for batch in batches:
            for row_slice in slices_by_size(batch["size"].to_numpy()):
                payloads = decode_records(
                    list(_fetch_records(dataset_dir, batch[row_slice])), checksums
                )
                doc_ids, ids = zip(*map(_unpack_payload, payloads))
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "start": batch["start"][row_slice],
                        "n_tokens": [len(packed) // 4 for packed in ids],
                        "ids": pa.array(ids, pa.binary()),
                    }
                )

    sorted_index = index.repartitionByRange(
        num_partitions, sort_key
    ).sortWithinPartitions(sort_key)
    return sorted_index.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def frame(payloads: Sequence[bytes], checksums: Crc32c) -> list[bytes]:
    """Add TFRecord framing to each payload: a length prefix and two masked checksums."""
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    record_parts = zip(
        lengths, checksums.masked(lengths), payloads, checksums.masked(payloads)
    )
    return [
        b"".join(
            [
                length,
                struct.pack("<I", length_crc),
                payload,
                struct.pack("<I", payload_crc),
            ]
        )
        for length, length_crc, payload, payload_crc in record_parts
    ]


def decode_records(records: list[bytes], checksums: Crc32c) -> list[bytes]:
    """Validate each record's length and checksums, and return the payloads."""
    payloads = [
        record[struct.calcsize("<QI") : -struct.calcsize("<I")] for record in records
    ]
    if frame(payloads, checksums) != records:
        raise CorruptRecordError("a token record is damaged or cut off")
    return payloads


def _read_raw_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def _fetch_records(dataset_dir: str, entries: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the record for each index entry, coalescing contiguous records into one read."""
    offsets = entries["offset"].to_numpy()
    sizes = entries["size"].to_numpy()
    range_keys = list(
        zip(entries["shard"].to_pylist(), offsets - sizes_to_offsets(sizes)[:-1])
    )
    for (shard, _), group in groupby(range(len(entries)), range_keys.__getitem__):
        indices = list(group)
        bounds = sizes_to_offsets(sizes[indices]).tolist()
        with open_file(f"{dataset_dir}/records/{shard}") as stream:
            data = stream.read_at(bounds[-1], offsets[indices[0]])
        yield from (data[start:end] for start, end in zip(bounds, bounds[1:]))


def _unpack_payload(payload: bytes) -> tuple[int | None, bytes]:
    doc_id, has_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_HEADER_FORMAT))
    return doc_id if has_id else None, ids.astype("<u4").tobytes()
