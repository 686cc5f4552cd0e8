"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from flightmill.llm.staging import stage_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, given edges from ``node`` to a smaller ``root``.

    The result has the same columns and omits the row for each component's minimum node. The number
    of iterations is polylogarithmic even on path graphs, and adjacency lists are never collected.
    """
    edges = stage_to_parquet(_drop_self_loops(edges), "links")
    while not _is_star_forest(edges):
        edges = stage_to_parquet(_small_star(_large_star(edges)), "links")
    return edges


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.select("node", "root").filter(col("node") != col("root")).distinct()


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its root to that root's own minimum root, if it has one."""
    min_roots = stage_to_parquet(
        _get_min_roots(edges).withColumnRenamed("node", "root"), "roots"
    )
    joined = edges.join(min_roots, "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its minimum root."""
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = edges.join(_get_min_roots(edges), "node")
    return _drop_self_loops(
        joined.select(node.alias("node"), col("least").alias("root"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, roots, is_root)"
    )
    root_counts = endpoints.groupBy("node").agg(
        (F.sum("roots") + F.max("is_root")).alias("strain")
    )
    return not root_counts.filter(col("strain") > 1).count()
