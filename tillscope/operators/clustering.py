"""K-means segmentation with stable segment IDs and exact centroid distances."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    lit,
    row_number,
    sqrt,
    transform,
    zip_with,
)

from tillscope.concurrency import map_concurrently
from tillscope.functions.arithmetic import settled
from tillscope.sources.scratch import materialize

# K-means converges to a local optimum, so fit this many seeds concurrently and keep the best result.
RESTARTS = 3
MAX_ITERATIONS = 100

# Maximum rounds of restarts. A round is retried if every restart leaves a cluster empty.
_MAX_TRIES = 5


def _fit_best_k_means(points: DataFrame, k: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k,
            seed=seed,
            weightCol="count",
            maxIter=MAX_ITERATIONS,
            predictionCol="_cluster",
        ).fit(points)

    for first_seed in range(0, _MAX_TRIES * RESTARTS, RESTARTS):
        models = map_concurrently(
            points.sparkSession, fit, range(first_seed, first_seed + RESTARTS)
        ).values()
        for model in sorted(models, key=lambda model: model.summary.trainingCost):
            if sum(size > 0 for size in model.summary.clusterSizes) == k:
                return model
    raise RuntimeError(f"K-means found no {k} non-empty clusters")


def k_means_segments(
    vectors: DataFrame, key_col: str, vector_col: str, k: int
) -> DataFrame:
    """Assign each row a ``segment`` and compute its Euclidean ``distance`` to the segment's centroid.

    Produces ``k`` non-empty segments, or one per distinct vector if there are fewer. Segments are numbered from 1 in
    order of their minimum key.
    """
    df = materialize(
        vectors.select(
            key_col, vector_col, transform(vector_col, settled).alias("_point")
        ),
        "points",
    )
    distinct_points = df.groupBy("_point").count()
    features = array_to_vector(col("_point"))
    if distinct_points.limit(k + 1).count() <= k:
        clustered = df.withColumn("_cluster", col("_point"))
    else:
        model = _fit_best_k_means(
            materialize(distinct_points, "distinct-points").withColumn(
                "features", features
            ),
            k,
        )
        clustered = model.transform(df.withColumn("features", features))

    centroid = vector_to_array(Summarizer.mean(array_to_vector(col(vector_col))))
    # At most k rows, so the unpartitioned window and the broadcast are safe.
    segments = (
        clustered.groupBy("_cluster")
        .agg(centroid.alias("_mean"), F.min(key_col).alias("_lowest"))
        .withColumn("segment", row_number().over(Window.orderBy("_lowest")))
    )
    squared_diffs = zip_with(
        vector_col, "_mean", lambda value, mean: (value - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(broadcast(segments), "_cluster").select(
        key_col, "segment", distance.alias("distance")
    )
