"""Pipeline that turns raw documents into training-ready token records.

Each stage consumes the full output of the previous one. Results are materialized as Parquet in the
shared checkpoint folder, so losing an executor never recomputes an earlier stage. All stages except
the last preserve their input columns, including any extra ones. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from candlehouse.llm.decontamination import drop_contaminated
from candlehouse.llm.mixing import mix_documents
from candlehouse.llm.near_dedup import drop_near_duplicates
from candlehouse.llm.quality_rules import drop_low_quality
from candlehouse.llm.queries import export_tokens, read_table, fit_training_mixture
from candlehouse.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID per cluster. Rows with a null ID are kept."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the language and source weights. Empty texts are dropped."""
    return mix_documents(
        docs, fit_training_mixture(docs, read_table(spark, sf_dir, "labels"))
    )


def token_records(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write a token record per row, even if duplicate or empty, and list the records read back."""
    return export_tokens(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_records", token_records),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
