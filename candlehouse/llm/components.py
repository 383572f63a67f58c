"""Find connected components of a document graph without collecting any component in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.sources.scratch import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each linked ``doc_id`` to its component's ``root``, given a two-column edge list.

    The root is the smallest id in the component and has no row of its own. The algorithm alternates
    large-star and small-star steps (Kiveris et al., 2014), so even long chains converge in a few
    iterations. The steps only aggregate minima, which are combined map-side before the shuffle.
    """
    pairs = pairs.toDF("a", "b").filter("a != b")
    edges = pairs.select(
        F.greatest("a", "b").alias("doc_id"), F.least("a", "b").alias("root")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every id either has exactly one root or is a root, but not both."""
    endpoints = edges.selectExpr("stack(2, doc_id, 1, root, 0) AS (id, has_root)")
    degrees = endpoints.groupBy("id").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.filter("has_root = 1 AND n > 1").isEmpty()


def _min_roots(edges: DataFrame) -> DataFrame:
    """Materialize each id's minimum root so Spark can split skewed keys in the downstream join."""
    return materialize(edges.groupBy("doc_id").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its root to that root's own minimum root, if it has one."""
    joined = edges.join(_min_roots(edges).toDF("root", "least"), "root", "left")
    return materialize(
        joined.select("doc_id", F.coalesce("least", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each id's minimum root, and link its other roots to that minimum."""
    joined = edges.join(_min_roots(edges), "doc_id")
    new_edges = joined.selectExpr(
        "IF(root = least, doc_id, root) AS doc_id", "least AS root"
    )
    return materialize(new_edges.distinct())
