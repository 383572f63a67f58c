"""Named ``(spark, data_dir)`` queries that apply each text operator to a full input table."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.llm.decontamination import find_contamination
from candlehouse.llm.domain_classifier import fit_domain_classifier
from candlehouse.llm.frames import text_or_empty
from candlehouse.llm.html_extraction import extract_main_text
from candlehouse.llm.line_dedup import dedup_lines
from candlehouse.llm.mixing import (
    Mixture,
    fit_mixture,
    assign_sampling_rates,
    tempered_source_weights,
)
from candlehouse.llm.near_dedup import find_near_duplicate_clusters
from candlehouse.llm.quality_rules import assess_quality
from candlehouse.llm.substring_dedup import dedup_substrings
from candlehouse.llm.token_encoder import TokenEncoder
from candlehouse.llm.token_records import read_token_records, write_token_records
from candlehouse.llm.warc import read_warc, write_warc
from candlehouse.sources.scratch import create_scratch_folder

VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.16, "fr": 0.16, "es": 0.16}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of the remaining text."""
    deduped = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(text_or_empty("text"), 256)
    return deduped.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's word counts and output hash."""
    deduped = dedup_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty("text"), r"\s(?:\s+|(?<! ))", " ")
    )
    digest = F.sha2(normalized_text, 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, filter result and failed rules."""
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster ID: the smallest ID among its exact and near duplicates."""
    return find_near_duplicate_clusters(read_table(spark, data_dir, "documents"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text with boilerplate removed."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def fit_training_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit sampling rates that match ``LANGUAGE_WEIGHTS`` and downweight the largest sources.

    The language classifier is trained on the documents listed in ``labels``. It then classifies
    every document, including mixed-language documents and those with a missing ``lang``.
    """
    labeled = docs.select("doc_id", "lang").join(
        labels.select("doc_id"), "doc_id", "left_semi"
    )
    classifier = fit_domain_classifier(
        docs, labeled.toDF("doc_id", "domain"), [*LANGUAGE_WEIGHTS]
    )
    return fit_mixture(
        docs, classifier, LANGUAGE_WEIGHTS, tempered_source_weights(docs)
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, sampling rate and copy count in the mixture."""
    docs = read_table(spark, data_dir, "documents")
    with_rates = assign_sampling_rates(
        docs, fit_training_mixture(docs, read_table(spark, data_dir, "labels"))
    )
    return with_rates.select(
        "doc_id", "source", "n_tokens", "domain", "posterior", "rate", "copies"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count and minimum edit distance."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.array_min("matches.distance").alias("edit_distance"),
    )


def export_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token records, read them back and return their token offsets, counts and CRC-32s.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    output_dir = create_scratch_folder(docs.sparkSession, "tokens")
    write_token_records(
        docs, output_dir, TokenEncoder(vocab_path, by_word=True), EOS_TOKEN_ID
    )
    records = read_token_records(docs.sparkSession, output_dir)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export token records and return each document's token offset, token count and CRC-32."""
    return export_tokens(read_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC and read them back. Duplicates of earlier pages become revisits."""
    output_dir = create_scratch_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
