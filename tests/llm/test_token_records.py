"""Test token records against direct tokenizer output. Texts built here are synthetic."""

import os
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlehouse.llm import queries
from candlehouse.llm.checksums import Crc32c
from candlehouse.llm.token_encoder import TokenEncoder
from candlehouse.llm.token_records import (
    read_token_index,
    read_token_records,
    write_token_records,
)
from tests.helpers import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)


def get_vocabulary_path(name=queries.VOCABULARY_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_force_token_records(rows):
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    start = 0
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        start += len(token_ids)
    return expected


def bitwise_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def test_crc32c_matches_reference():
    payloads = [
        random.Random(size).randbytes(size) for size in (0, 1, 63, 64, 65, 128, 9000, 0)
    ]
    assert Crc32c().plain(payloads).tolist() == list(map(bitwise_crc32c, payloads))
    assert Crc32c().plain([b"123456789"]).tolist() == [0xE3069283]


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(6)
    fragments = [*"aZ9'.Σİ \n\x1c\x85 ́ ", "'s", "<|endoftext|>", "the"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(500)),
    ]
    expected = TokenEncoder(get_vocabulary_path()).encode(pa.array(texts))
    encoder = TokenEncoder(get_vocabulary_path(), by_word=True, most_words=2000)
    assert [encoder.encode(pa.array(texts)[offset:]) for offset in (300, 0)] == [
        expected[300:],
        expected,
    ]
    with pytest.raises(ValueError):
        TokenEncoder(get_vocabulary_path("byte_bpe_50k.json"), by_word=True)


def test_handles_nulls_long_texts_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (-7, random_text(1, 150_000)),
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "twice")] * 2,
        (None, "last"),
    ]
    docs = table(spark, "doc_id long, text string", reversed(rows))
    result = queries.export_tokens(with_conflicting_columns(docs, "start", "shard"))
    assert collect_sorted(result) == brute_force_token_records(rows)
    assert queries.export_tokens(docs.limit(0)).count() == 0


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path):
    rows = [(1, "first"), *[(2, "the same again")] * 2000, (3, "last")]
    docs = table(spark, "doc_id long, text string", rows)
    path = str(tmp_path / "tokens")
    write_token_records(docs, path, TokenEncoder(get_vocabulary_path()), 2, shards=4)
    shard_sizes = collect_sorted(
        read_token_index(spark, path).groupBy("shard").count(), "count"
    )
    assert len(shard_sizes) == 4 and max(shard_sizes) < (700,)
    records = read_token_records(spark, path).withColumn("ids", F.crc32("ids"))
    assert collect_sorted(records) == brute_force_token_records(rows)


def test_record_framing_shuffled_reads_and_corruption_detection(spark, tmp_path):
    path = str(tmp_path / "100% tokens")
    texts = [random_text(n, n) for n in range(60)]
    encoder = TokenEncoder(get_vocabulary_path("byte_bpe_50k.json"))
    write_token_records(documents(spark, texts), path, encoder, 50256, shards=3)
    with pytest.raises(FileExistsError):
        write_token_records(documents(spark, texts), path, encoder, 50256)

    files = sorted((tmp_path / "100% tokens" / "records").iterdir())
    data = b"".join(file.read_bytes() for file in files)
    decoded = []
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    while data:
        [length] = struct.unpack_from("<Q", data)
        for segment in (data[:12], data[12 : 16 + length]):
            crc = bitwise_crc32c(segment[:-4])
            assert segment[-4:] == struct.pack(
                "<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32
            )
        decoded.append(
            tokenizer.decode(np.frombuffer(data[22 : 12 + length], "<u2").tolist())
        )
        data = data[16 + length :]
    assert len(files) == 3 and decoded == texts

    ordered, seed_1, seed_1_rerun, seed_2 = (
        read_token_records(spark, path, shuffle_seed=seed).collect()
        for seed in (None, 1, 1, 2)
    )
    assert (
        ordered != seed_1 == seed_1_rerun != seed_2
        and sorted(seed_1) == sorted(seed_2) == ordered
    )

    # Deliberately corrupt the file.
    files[1].write_bytes(files[1].read_bytes()[:-7] + b"damaged")
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_token_records(spark, path).collect()


def test_query_matches_tokenizer(spark, data_dir):
    rows = collect_sorted(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted(
        queries.token_records(spark, data_dir)
    ) == brute_force_token_records(rows)
