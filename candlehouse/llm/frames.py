"""DataFrame and column helpers shared by the text operators."""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.sources.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
MAX_BROADCAST_IDS_CONF = "spark.candlehouse.mostBroadcastIds"


class PassthroughColumns:
    """Aliases the columns an operator doesn't read to avoid name collisions with its own."""

    def __init__(self, df: DataFrame, *input_cols: str) -> None:
        self._names = {
            name if name in input_cols else f"carried_{index}": name
            for index, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._names)

    def restore(self, df: DataFrame, *new_cols: str) -> DataFrame:
        """Restore the original column names and append ``new_cols``, replacing any that collide."""
        names = {
            alias: name
            for alias, name in self._names.items()
            if name.lower() not in new_cols
        }
        return df.select(*names, *new_cols).toDF(*names.values(), *new_cols)


def with_struct_fields(df: DataFrame, struct: Column, *input_cols: str) -> DataFrame:
    """Add each field of ``struct``, computed from ``input_cols``, as a top-level column."""
    passthrough = PassthroughColumns(df, *input_cols)
    result_df = passthrough.rows.withColumn("added", struct)
    field_names = result_df.schema["added"].dataType.names
    return passthrough.restore(
        result_df.select(*passthrough.rows.columns, "added.*"), *field_names
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter where or how often it is used."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(name: str) -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings for actions that run inside the block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_splits(
    spark: SparkSession, total_size: int | None, split_size: int
) -> int:
    """Return the number of splits for ``total_size``, at least the shuffle partition count."""
    return max(shuffle_partitions(spark), math.ceil((total_size or 0) / split_size))


def filter_by_ids(docs_df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents with a set of ``doc_id`` values.

    The ids are counted first. Up to ``spark.candlehouse.mostBroadcastIds`` (default two million),
    they are broadcast to avoid shuffling the documents. Above that, documents are shuffled by id.
    """
    ids_df = materialize(ids_df.select("doc_id").distinct())
    can_broadcast = ids_df.count() <= int(
        docs_df.sparkSession.conf.get(MAX_BROADCAST_IDS_CONF, "2000000")
    )
    return docs_df.join(
        F.broadcast(ids_df) if can_broadcast else ids_df,
        docs_df["doc_id"] == ids_df["doc_id"],
        how,
    )


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
