"""File stream sources: watch a folder for new files, or replay a stored table as a stream."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candlehouse.sources.files import list_names, move
from candlehouse.sources.scratch import PARQUET_OPTIONS, create_scratch_folder

# Approximate micro-batch size limit when catching up on a backlog after an outage.
BATCH_BYTES = 256 * 2**30


def read_inbox_stream(
    spark: SparkSession,
    inbox_dir: str,
    schema: StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``inbox_dir`` or any of its subfolders."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(inbox_dir, recursiveFileLookup=True)


def replay(
    df: DataFrame,
    arrival_order: Column,
    start_query: Callable[[DataFrame], StreamingQuery],
    deliveries: int = 3,
) -> None:
    """Replay a table through a streaming job in ``deliveries`` batches of roughly equal size.

    Rows are assigned to batches by the numeric ``arrival_order`` column. The job is stopped after
    each batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    arrival_df = df.withColumn("_arrival", arrival_order)
    bounds = arrival_df.approxQuantile(
        "_arrival", [n / deliveries for n in range(1, deliveries)], 0.01
    )
    batch_index = sum(
        ((F.col("_arrival") > bound).cast("int") for bound in bounds), F.lit(0)
    )
    batched_df = arrival_df.withColumn(
        "delivery", F.lpad(batch_index.cast("string"), 6, "0")
    ).drop("_arrival")
    staging_dir = f"{create_scratch_folder(spark, 'replay')}/data"
    inbox_dir = create_scratch_folder(spark, "inbox")
    batched_df.write.options(**PARQUET_OPTIONS).partitionBy("delivery").parquet(
        staging_dir
    )
    for name in list_names(spark, staging_dir):
        move(spark, f"{staging_dir}/{name}", f"{inbox_dir}/{name}")
        query = start_query(read_inbox_stream(spark, inbox_dir, df.schema))
        try:
            query.awaitTermination()
        finally:
            query.stop()
