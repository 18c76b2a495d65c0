"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count, and the number of iterations grows with the logarithm of a component's size, not
with its diameter. A node's neighbours are never collected in one task, so heavily skewed node degrees are supported.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
)

from tillscope.operators.salting import SaltedGroups
from tillscope.sources.scratch import materialize, scratch_scope


def _explode_edges(df: DataFrame, *column_pairs: tuple[str, str]) -> DataFrame:
    edges = [
        struct(col(src_col).alias("node"), col(dst_col).alias("other"))
        for src_col, dst_col in column_pairs
    ]
    return df.select(inline(array(*edges)))


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return _explode_edges(edges_df, ("node", "other"), ("other", "node"))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return SaltedGroups(edges_df, ["node"], ["other"]).with_values(
        F.min("other").alias("smallest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    larger_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        col("other") > col("node")
    )
    return larger_df.select(
        col("other").alias("node"), least("node", "smallest").alias("other")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    rewired_df = _explode_edges(
        _with_min_neighbour(edges_df), ("node", "smallest"), ("other", "smallest")
    )
    return rewired_df.filter(col("node") != col("other")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    has_smaller_neighbour = bool_or(col("other") < col("node"))
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg((has_smaller_neighbour & (count("*") > 1)).alias("unsettled"))
    )
    return nodes_df.filter("unsettled").count() == 0


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest reachable node.

    ``raw_edges_df`` has two columns of the same orderable type. Edge direction and duplicates do not matter. Self-loops
    and edges with a null endpoint are ignored, so nodes with only such edges are omitted from the result.
    """
    src, dst = (raw_edges_df[i] for i in range(2))
    edges_df = raw_edges_df.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("other")
    )
    with scratch_scope() as persist_result:
        edges_df = materialize(edges_df.distinct(), "edges")
        while not _is_star_forest(edges_df):
            edges_df = materialize(_small_star(_large_star(edges_df)), "edges")
        roots_df = _explode_edges(edges_df, ("other", "other")).distinct()
        return persist_result(
            edges_df.union(roots_df).withColumnRenamed("other", "component"),
            "components",
        )
