"""Scratch storage for intermediate results that survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from candlehouse.sources.files import create_temporary_folder

# The default Snappy codec compresses price columns poorly. Each row group is read by one task, so
# small row groups increase parallelism on a few expensive files, such as raw payloads.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(4 * 2**20)}


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared ``spark.checkpoint.dir``, kept until the application ends.

    Only a single-machine session may leave that setting out.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return create_temporary_folder(spark, base_dir, f"candlehouse-{purpose}")


def write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The folder must not already exist."""
    df.write.options(**PARQUET_OPTIONS).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet for reuse. Unlike a checkpoint, it allows column pruning."""
    return write_and_read_back(
        df, f"{create_scratch_folder(df.sparkSession, 'rows')}/data"
    )
