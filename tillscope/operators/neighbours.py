"""Approximate nearest neighbour search by cosine similarity, without an all-pairs comparison.

The initial neighbour graph is built by sorting vectors by several locality-sensitive hashes (LSH) and comparing them
within blocks of each ordering. Neighbours of neighbours are likely to be close too, so each iteration then compares
vectors that share a neighbour (NN-descent; Dong, Charikar and Li, 2011), until the graph converges. Comparisons per
vector and iteration are bounded, regardless of table size or the number of duplicate vectors.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    bool_and,
    col,
    collect_list,
    desc,
    lit,
    pandas_udf,
    posexplode,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from tillscope.operators.groups import split_by_size
from tillscope.operators.series import POSITION, Series
from tillscope.sources.scratch import materialize, scratch_scope

BLOCK_ROWS = 500
MAX_ITERATIONS = 12

_N_ORDERS, _CODE_BITS = 3, 48

# Neighbours kept per vector beyond the requested k, used to discover more candidates.
_EXTRA_NEIGHBOURS = 25

# Maximum number of new neighbours a vector can gain from one group per iteration.
_CANDIDATES_PER_GROUP = 3

# Stop once an iteration replaces at most this fraction of the top-k neighbours.
_CONVERGENCE_THRESHOLD = 0.03

# Round similarities to this many places so that identical vectors tie wherever they are compared.
_DECIMAL_PLACES = 13


def _normalize_vectors(vectors: DataFrame, key: str, vector_col: str) -> DataFrame:
    norm = sqrt(aggregate(vector_col, lit(0.0), lambda acc, x: acc + x * x))
    norms = array_repeat(norm, size(vector_col))
    return vectors.select(
        col(key).alias("id"),
        zip_with(vector_col, norms, lambda x, y: x / y).alias("vector"),
    )


def _assign_initial_blocks(
    points: DataFrame, n_points: int, block_rows: int
) -> DataFrame:
    """Assign each ``id`` a ``group`` in every LSH ordering. Group sizes within an ordering differ by at most one."""
    component_means = (
        points.select(posexplode("vector"))
        .groupBy("pos")
        .agg(avg("col"))
        .orderBy("pos")
    )
    centroid = np.array([mean for _, mean in component_means.collect()])
    hyperplanes = np.random.default_rng(0).normal(
        size=(_N_ORDERS, len(centroid), _CODE_BITS)
    )

    @pandas_udf("array<bigint>")
    def compute_lsh_codes(vectors: pd.Series) -> pd.Series:
        bits = (np.stack(vectors) - centroid) @ hyperplanes > 0
        return pd.Series(list((bits @ 2 ** np.arange(_CODE_BITS)).T))

    hashed = points.select(
        "id", posexplode(compute_lsh_codes("vector")).alias("order", "code")
    )
    ordered = Series.ordered(
        split_by_size(hashed, []), "order", "code", xxhash64("order", "id")
    ).rows()
    n_blocks = -(-n_points // block_rows)
    return ordered.selectExpr(
        "id",
        f"({POSITION} - 1) * {n_blocks} div {max(n_points, 1)} AS group",
        "true AS is_new",
    )


def _build_neighbourhoods(
    graph: DataFrame, max_degree: int, last_iteration: int
) -> DataFrame:
    """Build a ``group`` per vector from its neighbours and its ``max_degree`` nearest reverse neighbours."""
    is_new = (col("sweep") == last_iteration).alias("is_new")
    rank = row_number().over(
        Window.partitionBy("neighbour").orderBy(desc("similarity"), "id")
    )
    in_edges = (
        graph.withColumn("place", rank)
        .where(col("place") <= max_degree)
        .select("neighbour", "id", is_new)
    )
    members = (
        graph.select("id", "neighbour", is_new)
        .union(in_edges)
        .toDF("group", "id", "is_new")
    )
    return members.groupBy("group", "id").agg(bool_and("is_new").alias("is_new"))


def _score_candidate_pairs(
    members: DataFrame, max_candidates: int, comparisons: Accumulator | None
) -> DataFrame:
    """Return each member's top ``max_candidates`` matches in its group above its similarity threshold, ``bar``.

    Pairs in which neither member is new are excluded.
    """

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, is_new, thresholds, vectors = batch["members"].flatten().flatten()
            ids, is_new, thresholds = (
                column.to_numpy(zero_copy_only=False)
                for column in (ids, is_new, thresholds)
            )
            vectors = vectors.flatten().to_numpy().reshape(len(ids), -1)
            edges = []
            sizes = batch["members"].value_lengths().to_numpy()
            for idx in np.split(np.arange(len(ids)), np.cumsum(sizes)[:-1]):
                similarity = (vectors[idx] @ vectors[idx].T).round(_DECIMAL_PLACES)
                similarity[
                    ~(is_new[idx] | is_new[idx, None]) | (idx == idx[:, None])
                ] = -np.inf
                top_idx = np.argsort(-similarity, axis=1)[:, :max_candidates]
                top_scores = np.take_along_axis(similarity, top_idx, axis=1)
                mask = top_scores > thresholds[idx, None]
                edges.append(
                    (
                        ids[idx].repeat(mask.sum(axis=1)),
                        ids[idx][top_idx[mask]],
                        top_scores[mask],
                    )
                )
            if comparisons is not None:
                comparisons.add(int((sizes * (sizes - 1) // 2).sum()))
            yield pa.record_batch(
                list(map(np.concatenate, zip(*edges))),
                ["id", "neighbour", "similarity"],
            )

    members_agg = sort_array(
        collect_list(struct("id", "is_new", "bar", "vector"))
    ).alias("members")
    return (
        members.groupBy("group")
        .agg(members_agg)
        .mapInArrow(compare_groups, "id long, neighbour long, similarity double")
    )


def _best(edges: DataFrame, max_degree: int) -> DataFrame:
    """Keep the top ``max_degree`` distinct edges per id, with their ``position`` and earliest iteration (``sweep``)."""
    pairs = edges.repartition("id").groupBy("id", "neighbour")
    distinct = pairs.agg(
        F.max("similarity").alias("similarity"), F.min("sweep").alias("sweep")
    )
    position = row_number().over(
        Window.partitionBy("id").orderBy(desc("similarity"), "sweep", "neighbour")
    )
    return materialize(
        distinct.withColumn("position", position).where(col("position") <= max_degree),
        "neighbours",
    )


def nearest_neighbours(
    vectors: DataFrame,
    key: str,
    vector_col: str,
    k: int,
    block_rows: int = BLOCK_ROWS,
    comparisons: Accumulator | None = None,
) -> DataFrame:
    """Return each row's ``k`` nearest neighbours as ``key``, ``position``, ``neighbour`` and exact ``similarity``.

    ``key`` must be a unique bigint and ``vector_col`` a non-zero array of doubles with the same length in every row.
    The search is approximate and may miss a few true neighbours. ``comparisons`` counts the pairs compared.
    """
    max_degree = k + _EXTRA_NEIGHBOURS
    with scratch_scope() as keep:
        points = materialize(
            _normalize_vectors(vectors, key, vector_col), "unit-vectors"
        )
        n_points = points.count()
        blocks = _assign_initial_blocks(
            points, n_points, max(block_rows, 2 * k + 2)
        ).join(points, "id")
        edges = _score_candidate_pairs(
            blocks.withColumn("bar", lit(-2.0)), max_degree, comparisons
        )
        graph = _best(edges.withColumn("sweep", lit(0)), max_degree)
        for iteration in range(1, MAX_ITERATIONS + 1):
            thresholds = graph.where(col("position") == max_degree).select(
                "id", col("similarity").alias("bar")
            )
            candidates = points.join(thresholds, "id", "left").fillna({"bar": -2.0})
            members = _build_neighbourhoods(graph, max_degree, iteration - 1).join(
                candidates, "id"
            )
            edges = _score_candidate_pairs(
                members, _CANDIDATES_PER_GROUP, comparisons
            ).withColumn("sweep", lit(iteration))
            graph = _best(graph.drop("position").union(edges), max_degree)
            if (
                graph.where(f"sweep = {iteration} AND position <= {k}").count()
                <= _CONVERGENCE_THRESHOLD * k * n_points
            ):
                break
        nearest = graph.where(col("position") <= k)
        return keep(
            nearest.select(col("id").alias(key), "position", "neighbour", "similarity"),
            "nearest",
        )
