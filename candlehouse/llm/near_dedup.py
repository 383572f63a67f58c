"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Documents whose BagMinHash signatures match in a band share an LSH bucket. Clusters are the
connected components of same-bucket pairs whose exact multiset similarity meets the threshold. They
are computed without enumerating all pairs in a bucket or capping its size:

1. Link exact duplicates to the copy with the smallest ID and exclude them from later steps.
2. Verify each bucket member against the member with the smallest ID. This resolves a group of
   near duplicates of any size in linear time.
3. Where the other members still span several clusters, prune those that share too few shingles
   with all other clusters combined, such as pages that only have one passage in common.
4. Compare the remaining candidates exactly in bounded-size tiles, each emitting a spanning forest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.arrays import iter_row_chunks
from candlehouse.llm.bag_minhash import ShingleBags, band_keys
from candlehouse.llm.components import find_connected_components
from candlehouse.llm.frames import PassthroughColumns, filter_by_ids
from candlehouse.operators.rows import deduplicate_by_key
from candlehouse.sources.scratch import materialize

# Fixed cost added to each document's shingle count, which bounds the number of rows per tile.
_ROW_OVERHEAD = 256
_CONTENT_HASH_EXPR = "unhex(sha2(coalesce(text, ''), 256))"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability ``(1 - s**band_size)**bands``: by
    default 1 in 20,000 at the threshold, and 1 in 5 billion at 0.9. ``tile_shingles`` bounds the
    memory of a task that compares many texts at once.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    tile_shingles: int = 250_000

    def reached[T](self, overlap: T, total: T) -> T:
        """Return whether ``overlap / total`` meets the threshold, for integer columns or arrays."""
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        return overlap * denominator >= total * numerator


def find_near_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest ID in its cluster.

    Texts shorter than one shingle match only if all their words match, so null, empty and blank
    texts form one cluster. Rows with the same ID count as one document; if their texts differ, the
    one with the smallest SHA-256 is used. Rows with a null ID get a null ``class_id``. Texts are
    compared in full and other columns are ignored. Empty input produces empty output.
    """
    df = PassthroughColumns(docs, "doc_id", "text").rows
    return _with_class_id(df.select("doc_id"), _find_cluster_roots(df, config))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row for the smallest ID in each cluster, plus all null-ID rows, unchanged."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    retained = filter_by_ids(
        passthrough.rows, _find_cluster_roots(passthrough.rows, config), "left_anti"
    )
    duplicate_ids = (
        passthrough.rows.groupBy("doc_id")
        .count()
        .filter("doc_id IS NOT NULL AND count > 1")
    )
    if not duplicate_ids.isEmpty():
        deduplicated = deduplicate_by_key(
            filter_by_ids(retained, duplicate_ids, "left_semi"),
            ["doc_id"],
            _CONTENT_HASH_EXPR,
        )
        retained = filter_by_ids(retained, duplicate_ids, "left_anti").union(
            deduplicated
        )
    return passthrough.restore(retained)


def _find_cluster_roots(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map each non-root document to its ``root``, the smallest ID in its cluster."""
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text", f"{_CONTENT_HASH_EXPR} AS content"
    )
    sketches = materialize(
        deduplicate_by_key(_compute_minhash_bands(texts, config), ["doc_id"], "content")
    )
    exact_duplicates = _pair_with_bucket_first(
        sketches.select("doc_id", F.col("content").alias("bucket"))
    )
    distinct = sketches.join(exact_duplicates, "doc_id", "left_anti")
    members = _pair_with_bucket_first(
        distinct.select("doc_id", F.explode("bands").alias("bucket"))
    )

    pairs = members.select("doc_id", "first").distinct()
    candidate_ids = members.select(
        F.explode(F.array("doc_id", "first")).alias("doc_id")
    )
    sizes = sketches.select("doc_id", "content", "size")
    # Deduplicate before the join, whose shuffle would send all copies of a row to one task.
    texts = filter_by_ids(texts, candidate_ids, "left_semi").dropDuplicates(
        ["doc_id", "content"]
    )
    texts = materialize(texts.join(sizes, ["doc_id", "content"]).drop("content"))
    roots = find_connected_components(_verify(pairs, texts, config))

    edges = exact_duplicates.select("doc_id", "first").union(roots)
    unresolved = _filter_multi_cluster_buckets(
        _with_class_id(members.drop("first"), roots)
    )
    if not unresolved.isEmpty():
        unresolved = _filter_multi_cluster_buckets(
            _prune_candidates(unresolved, texts, config)
        )
    if not unresolved.isEmpty():
        edges = edges.union(_compare_in_tiles(unresolved, texts, config))
    return find_connected_components(edges)


def _compute_minhash_bands(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count and the LSH band keys of its signature."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches, "text"):
            bags = ShingleBags(chunk["text"], config.shingle_words)
            signatures = bags.signatures(config.bands * config.band_size)
            with_sizes = chunk.select(["doc_id", "content"]).append_column(
                "size", pa.array(bags.sizes)
            )
            yield with_sizes.append_column("bands", band_keys(signatures, config.bands))

    return texts.mapInArrow(
        compute_sketches, "doc_id long, content binary, size long, bands array<long>"
    )


def _pair_with_bucket_first(members: DataFrame) -> DataFrame:
    """Pair each ``bucket`` member with the bucket's smallest ID, ``first``, excluding self-pairs."""
    min_ids = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    # Materialize before the join so that Spark can split its skewed buckets.
    min_ids = materialize(min_ids.filter("n > 1").drop("n"))
    return materialize(members.join(min_ids, "bucket").filter("doc_id != first"))


def _with_class_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("root", "doc_id")).drop("root")


def _verify(pairs: DataFrame, texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep the (``doc_id``, ``first``) pairs whose exact similarity meets the threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches, "text", "first_text"):
            pair_texts = pa.concat_arrays([chunk["text"], chunk["first_text"]])
            bags = ShingleBags(pair_texts, config.shingle_words)
            overlaps = bags.pair_overlaps()
            is_match = config.reached(
                overlaps, bags.sizes.reshape(2, -1).sum(axis=0) - overlaps
            )
            yield chunk.select(["doc_id", "first"]).filter(is_match)

    first_texts = texts.selectExpr(
        "doc_id AS first", "text AS first_text", "size AS first_size"
    )
    size_filter = config.reached(
        F.least("size", "first_size"), F.greatest("size", "first_size")
    )
    joined = pairs.join(texts, "doc_id").join(first_texts, "first").filter(size_filter)
    return joined.mapInArrow(verify_pairs, "doc_id long, first long")


def _filter_multi_cluster_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs with more than one ``class_id``."""
    key_flags = df.groupBy(key).agg(
        (F.min("class_id") < F.max("class_id")).alias("is_spread")
    )
    return df.join(
        materialize(key_flags.filter("is_spread").select(key)), key, "left_semi"
    )


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    return materialize(_filter_multi_cluster_keys(members, "bucket"))


def _prune_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop the members that can't reach the threshold with any member of another cluster."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches, "text"):
            bags = ShingleBags(chunk["text"], config.shingle_words)
            batch = chunk.select(["doc_id", "class_id", "size"]).take(bags.owners)
            batch = batch.append_column(
                "shingle", pa.array(bags.shingles.view(np.int64))
            )
            yield batch.append_column("weight", pa.array(bags.weights))

    docs = texts.join(members.select("doc_id", "class_id").distinct(), "doc_id")
    schema = "doc_id long, class_id long, size long, shingle long, weight long"
    shared_shingles = _filter_multi_cluster_keys(
        materialize(docs.mapInArrow(explode_shingles, schema)), "shingle"
    )
    overlaps = shared_shingles.groupBy("doc_id", "size").agg(
        F.sum("weight").alias("shared")
    )
    candidates = overlaps.filter(config.reached(F.col("shared"), F.col("size")))
    return materialize(members.join(candidates, "doc_id", "left_semi"))


def _compare_in_tiles(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare bucket members exactly and return edges between matching clusters.

    Overlapping buckets are merged into an ``area`` to avoid comparing a pair once per band.
    Documents outside the area's largest cluster are the queries, which are compared with all of the
    area's documents tile by tile. The largest cluster is never compared with itself.
    """
    areas = find_connected_components(
        _pair_with_bucket_first(members).select("doc_id", "first")
    )
    docs = members.select("doc_id", "class_id").distinct().join(areas, "doc_id", "left")
    docs = materialize(
        docs.withColumn("area", F.coalesce("root", "doc_id")).join(texts, "doc_id")
    )

    def count_tiles(weight: Column) -> Column:
        return F.ceil(weight / config.tile_shingles)

    weight = F.sum(F.col("size") + _ROW_OVERHEAD)
    cluster_weights = docs.groupBy("area", "class_id").agg(weight.alias("weight"))
    grids = cluster_weights.groupBy("area").agg(
        F.max(F.struct("weight", "class_id"))["class_id"].alias("largest"),
        count_tiles(F.sum("weight") - F.max("weight")).alias("rows"),
        count_tiles(F.sum("weight")).alias("columns"),
    )
    docs_with_grid = docs.join(materialize(grids), "area")

    def replicate_to_tiles(
        df: DataFrame, is_query: bool, hash_axis: str, explode_axis: str
    ) -> DataFrame:
        return df.select(
            "area",
            "class_id",
            "text",
            F.lit(is_query).alias("is_query"),
            F.pmod(F.xxhash64("doc_id"), F.col(f"{hash_axis}s")).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"{explode_axis}s") - 1)).alias(
                explode_axis
            ),
        )

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_query", "descending")])
        n_queries = tile["is_query"].to_numpy().sum()
        cluster_ids = tile["class_id"].to_numpy()
        bags = ShingleBags(tile["text"], config.shingle_words)
        overlaps = bags.cross_overlaps(n_queries)
        union_sizes = bags.sizes[:n_queries, None] + bags.sizes[n_queries:] - overlaps
        query_indices, match_indices = np.nonzero(config.reached(overlaps, union_sizes))
        return _spanning_forest(
            cluster_ids[query_indices], cluster_ids[n_queries + match_indices]
        )

    queries = replicate_to_tiles(
        docs_with_grid.filter("class_id != largest"), True, "row", "column"
    )
    combined = queries.unionByName(
        replicate_to_tiles(docs_with_grid, False, "column", "row")
    )
    # If area were a separate grouping key, Spark could reuse the join's partitioning and leave
    # all of an area's tiles in one partition.
    tiled = combined.withColumn("tile", F.concat_ws(" ", "area", "row", "column"))
    return tiled.groupBy("tile").applyInArrow(compare_tile, "doc_id long, root long")


def _spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce the edges to at most one per ID while preserving the connected components."""
    ids, edges = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return pa.table({"doc_id": ids, "root": ids[roots]})
