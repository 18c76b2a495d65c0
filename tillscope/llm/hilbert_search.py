"""Approximate maximum inner product search using shifted space-filling curves.

Each distinct candidate or query vector is one *point*. Spark range-sorts the points along each of several
``hilbert_curves`` and splits each ordering into blocks. A query scans the blocks within its *search radius* on every
curve, the candidates in those blocks are scored on their original vectors, and the per-block top results are merged.

The radius is calibrated on the data. A bounded sample of the queries is searched exactly, and the radius is the
smallest that reaches the target recall of their true neighbours. It is small for clustered vectors, and grows with
the table size for vectors with no structure.
"""

import logging
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    inline,
    isnull,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from tillscope.llm.arrays import ranges, run_bounds
from tillscope.llm.hilbert_curves import Curves
from tillscope.llm.tasks import Columns, map_groups, map_partitions
from tillscope.operators.groups import split_by_size
from tillscope.operators.salting import SaltedGroups
from tillscope.operators.series import POSITION, Series
from tillscope.sources.scratch import materialize, scratch_scope

N_CURVES = 16
TARGET_RECALL = 0.95

# Maximum sample sizes: vectors used to fit the grids, and queries used to measure recall.
FIT_SAMPLE, N_PROBES = 2048, 256

_MIN_BLOCK, _MAX_BLOCK = 128, 4096

# Maximum number of query blocks that one task scores against a candidate block, and the query batch size.
_COHORT_BLOCKS, _QUERIES_AT_ONCE = 8, 64

_POINT_FIELD = "point struct<high: bigint, low: bigint>"
_SCORE_SCHEMA = f"{_POINT_FIELD}, vec_id bigint, score double"

_log = logging.getLogger(__name__)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and add ``point``, a 128-bit hash shared by identical vectors."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )
    hash_halves = (
        xxhash64(lit(half), vector.cast("array<double>")).alias(half)
        for half in ("high", "low")
    )
    return valid_df.select(
        struct(*hash_halves).alias("point"), col("vec_id").cast("bigint"), "embedding"
    )


def _deduplicate_vectors(
    candidates: DataFrame, queries: DataFrame, top_k: int
) -> DataFrame:
    """Return one row per distinct vector, with a query flag (``asks``) and its ``top_k`` smallest candidate ``ids``.

    Ties go to the smaller id, so further duplicates could never rank in the top k.
    """
    duplicate_rank = dense_rank().over(Window.partitionBy("point").orderBy("vec_id"))
    eligible_df = (
        candidates.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= top_k)
        .drop("copy")
    )
    combined_df = eligible_df.unionByName(
        queries.drop("vec_id"), allowMissingColumns=True
    )
    return combined_df.groupBy("point", "embedding").agg(
        collect_set("vec_id").alias("ids"), bool_or(isnull("vec_id")).alias("asks")
    )


def _to_embedding_matrix(
    points: pa.Table | pa.RecordBatch, dimension: int
) -> np.ndarray:
    matrix = np.zeros((len(points), dimension))
    vectors = points["embedding"]
    matrix[np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors)
    )
    return matrix


def _top_k_candidates(
    queries: pa.Table, points: pa.Table, dimension: int, top_k: int
) -> Columns:
    """Return the ``top_k`` highest-scoring ids in ``points`` for each query.

    A matrix product shortlists the candidates. Its rounding depends on a vector's position in the matrix, so the
    shortlisted scores are then recomputed by summing the components in a fixed order, from first to last.
    """
    counts = pc.list_value_length(points["ids"]).to_numpy()
    ids = pc.list_flatten(points["ids"]).to_numpy()
    query_matrix = _to_embedding_matrix(queries, dimension)
    candidate_matrix = np.repeat(
        _to_embedding_matrix(points, dimension), counts, axis=0
    )
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    tolerances = (
        1e-12
        * np.abs(query_matrix).sum(axis=1, keepdims=True)
        * np.abs(candidate_matrix).max(initial=0)
    )
    for start in range(0, len(query_matrix) if len(ids) else 0, _QUERIES_AT_ONCE):
        batch_slice, kth = slice(start, start + _QUERIES_AT_ONCE), -min(top_k, len(ids))
        approx_scores = query_matrix[batch_slice] @ candidate_matrix.T
        thresholds = (
            np.partition(approx_scores, kth, axis=1)[:, [kth]] - tolerances[batch_slice]
        )
        rows, columns = np.divmod(np.flatnonzero(approx_scores >= thresholds), len(ids))
        scores = sum(
            left[rows] * right[columns]
            for left, right in zip(
                query_matrix[batch_slice].T, candidate_matrix.T, strict=True
            )
        )
        order = np.lexsort((ids[columns], -scores, rows))
        top_indices = order[ranges(0, np.diff(run_bounds(rows))) < top_k]
        results.append(
            (start + rows[top_indices], ids[columns[top_indices]], scores[top_indices])
        )
    rows, vec_ids, scores = map(np.concatenate, zip(*results, strict=True))
    return {
        "point": queries["point"].combine_chunks().take(rows),
        "vec_id": vec_ids,
        "score": scores,
    }


def _merge_top_k(scores: DataFrame, top_k: int) -> DataFrame:
    rank = dense_rank().over(
        Window.partitionBy("point").orderBy(desc("score"), "vec_id")
    )
    return (
        scores.withColumn("rank", rank)
        .filter(col("rank") <= top_k)
        .drop("rank")
        .distinct()
    )


def _compute_curve_positions(
    points: DataFrame, dimension: int, n_curves: int
) -> DataFrame:
    """Return each ``point`` with its positions (``places``) on the concatenated curves, distinct even for tied keys."""
    curves = Curves.fit(
        _to_embedding_matrix(
            points.orderBy("point").limit(FIT_SAMPLE).toArrow(), dimension
        ),
        n_curves,
    )

    def compute_curve_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for curve, keys in enumerate(
                curves.keys(_to_embedding_matrix(batch, dimension))
            ):
                yield {
                    "point": batch["point"],
                    "curve": np.full(len(keys), curve),
                    "key": keys,
                }

    keyed_df = map_partitions(
        points.select("point", "embedding"),
        compute_curve_keys,
        f"{_POINT_FIELD}, curve int, key bigint",
    )
    ordered_df = Series.ordered(
        split_by_size(keyed_df, []), "curve", "key", "point"
    ).rows()
    return ordered_df.groupBy("point").agg(
        sort_array(collect_list(POSITION)).alias("places")
    )


def _estimate_search_radius(
    index: DataFrame, dimension: int, top_k: int, target_recall: float
) -> int:
    """Return the smallest radius, measured on each pair's closest curve, at which sampled queries reach the recall."""
    query_sample = index.filter("asks").orderBy("point").limit(N_PROBES).toArrow()

    def search_exactly(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _top_k_candidates(query_sample, pa.table(batch), dimension, top_k)
            for batch in batches
        )

    # Both broadcast tables have at most N_PROBES * top_k rows.
    ground_truth = _merge_top_k(
        map_partitions(index.select("embedding", "ids"), search_exactly, _SCORE_SCHEMA),
        top_k,
    )
    query_positions = index.sparkSession.createDataFrame(
        query_sample.select(["point", "places"])
    )
    ground_truth = ground_truth.join(
        broadcast(query_positions), "point"
    ).withColumnsRenamed({"point": "probe", "places": "home"})
    pairs = index.select("point", "places", explode("ids").alias("vec_id")).join(
        broadcast(ground_truth), "vec_id"
    )
    min_distance = array_min(
        zip_with("places", "home", lambda pos, query_pos: F.abs(pos - query_pos))
    )
    distances = (
        pairs.filter("point != probe")
        .select("probe", "point", min_distance.alias("gap"))
        .distinct()
        .toArrow()["gap"]
    )
    radius = (
        int(np.quantile(distances.to_numpy(), target_recall, method="higher"))
        if len(distances)
        else 0
    )
    _log.info(
        "A reach of %d places finds %.0f%% of %d true neighbours",
        radius,
        100 * target_recall,
        len(distances),
    )
    return radius


def _score_windows(
    index: DataFrame, radius: int, dimension: int, top_k: int
) -> DataFrame:
    """Score each block against the queries within ``radius``. Blocks are fixed position ranges, which avoids skew."""
    block_size = min(max(ceil(radius / 2), _MIN_BLOCK), _MAX_BLOCK)
    radius_blocks = ceil(radius / block_size)
    exploded_df = index.select("*", posexplode("places").alias("curve", "place"))

    def block_id_at(offset: int) -> Column:
        return floor((col("place") + offset) / block_size)

    all_cohorts = explode(
        sequence(lit(0), lit(2 * radius_blocks // _COHORT_BLOCKS))
    ).alias("cohort")
    candidates = exploded_df.filter(size("ids") > 0)
    candidate_rows = candidates.select(
        "curve", block_id_at(0).alias("block"), all_cohorts, "embedding", "ids"
    )
    query_blocks = exploded_df.filter("asks").withColumn(
        "block", explode(sequence(block_id_at(-radius), block_id_at(radius)))
    )
    query_cohort = floor(
        (block_id_at(0) - col("block") + radius_blocks) / _COHORT_BLOCKS
    ).alias("cohort")
    query_rows = query_blocks.select(
        "curve", "block", query_cohort, "embedding", "point"
    )

    def score_block(group: pa.Table) -> Columns:
        is_query = group["ids"].is_null()
        return _top_k_candidates(
            group.filter(is_query), group.filter(pc.invert(is_query)), dimension, top_k
        )

    combined_df = candidate_rows.unionByName(query_rows, allowMissingColumns=True)
    return map_groups(
        combined_df, ["curve", "block", "cohort"], score_block, _SCORE_SCHEMA
    )


def _search_neighbours(
    points: DataFrame, top_k: int, n_curves: int, target_recall: float
) -> DataFrame:
    """Return the ``top_k`` best candidates found for each query point."""
    dimension = points.agg(F.max(size("embedding"))).first()[0]
    if dimension is None:
        return points.sparkSession.createDataFrame([], _SCORE_SCHEMA)
    index = materialize(
        points.join(_compute_curve_positions(points, dimension, n_curves), "point"),
        "curve-index",
    )
    radius = max(_estimate_search_radius(index, dimension, top_k, target_recall), top_k)
    return _merge_top_k(_score_windows(index, radius, dimension, top_k), top_k)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_curves: int = N_CURVES,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Find each query's approximate top ``k`` candidates by inner product, excluding the query's own id.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, which is computed in double precision. Ties go to the smaller ``vec_id``.

    A row is dropped if its id is null, or its vector is null, empty or zero or has a null or non-finite component.
    Shorter vectors are zero-padded. Duplicate rows count once, and an id with several vectors is listed once, with
    its best score. If either table is empty, so is the result.
    """
    with scratch_scope() as persist_result:
        # Fetch one extra candidate, since a query may match itself.
        fetch_k = k + 1
        valid_queries = _filter_valid_vectors(queries)
        points = materialize(
            _deduplicate_vectors(
                _filter_valid_vectors(candidates), valid_queries, fetch_k
            ),
            "points",
        )
        neighbour_list = collect_list(struct("vec_id", "score")).alias("found")
        neighbours = (
            _search_neighbours(points, fetch_k, n_curves, target_recall)
            .groupBy("point")
            .agg(neighbour_list)
        )
        salted_queries = SaltedGroups(
            valid_queries.select("point", col("vec_id").alias("query_id")),
            ["point"],
            ["query_id"],
        )
        pairs = (
            salted_queries.look_up(neighbours, "inner")
            .select("query_id", inline("found"))
            .filter("vec_id != query_id")
        )
        best_scores = (
            pairs.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return persist_result(
            best_scores.select(
                "query_id", rank.alias("rank"), "vec_id", "score"
            ).filter(col("rank") <= k),
            "nearest",
        )
