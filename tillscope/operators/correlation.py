"""Pairwise correlation of items that co-occur in baskets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, when

from tillscope.functions.statistics import (
    correlation_from_covariance,
    exceeds_with_tolerance,
)
from tillscope.operators.joins import join_null_safe
from tillscope.sources.scratch import materialize

# Each task converts its baskets to dense blocks of at most this many cells.
_BLOCK_CELLS = 1_000_000

# Per item pair and block: co-occurrence count, each item's mean and range, and centred sums of squares and products.
_MOMENTS = (
    "n",
    "mean_a",
    "min_a",
    "max_a",
    "squares_a",
    "mean_b",
    "min_b",
    "max_b",
    "squares_b",
    "products",
)


def _compute_block_moments(baskets: DataFrame) -> DataFrame:
    def iter_dense_blocks(
        entries: pa.ListArray,
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        names, values = entries.flatten().flatten()
        items = pc.unique(names).sort()
        if len(entries) > 1 and len(entries) * len(items) > _BLOCK_CELLS:
            yield from iter_dense_blocks(entries[: len(entries) // 2])
            yield from iter_dense_blocks(entries[len(entries) // 2 :])
            return
        block = np.full((len(entries), len(items)), np.nan)
        block[
            pc.list_parent_indices(entries).to_numpy(),
            pc.index_in(names, items).to_numpy(),
        ] = values.to_numpy()
        yield items, block

    def compute_moments(
        values: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        masked = np.where(mask, values, np.nan)
        mean = np.nanmean(masked, axis=0)
        deviations = np.where(mask, values - mean, 0.0)
        return deviations, [
            mean,
            np.nanmin(masked, axis=0),
            np.nanmax(masked, axis=0),
            (deviations**2).sum(axis=0),
        ]

    def aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items, block in (
            chunk for batch in batches for chunk in iter_dense_blocks(batch.column(0))
        ):
            for a in range(len(items)):
                rows = block[~np.isnan(block[:, a])]
                b_indices = (
                    a + 1 + np.flatnonzero(~np.isnan(rows[:, a + 1 :]).all(axis=0))
                )
                mask = ~np.isnan(rows[:, b_indices])
                deviations_a, moments_a = compute_moments(rows[:, [a]], mask)
                deviations_b, moments_b = compute_moments(rows[:, b_indices], mask)
                n = mask.sum(axis=0, dtype=float)
                products = (deviations_a * deviations_b).sum(axis=0)
                pair = [pa.repeat(items[a], len(b_indices)), items.take(b_indices)]
                yield pa.record_batch(
                    [*pair, n, *moments_a, *moments_b, products],
                    names=["a", "b", *_MOMENTS],
                )

    return baskets.mapInArrow(
        aggregate,
        "a string, b string, " + ", ".join(f"{name} double" for name in _MOMENTS),
    )


def pairwise_correlation(baskets: DataFrame, basket_col: str) -> DataFrame:
    """Compute Pearson's r for each item pair ``a`` < ``b``, over the ``n`` baskets that contain both.

    ``basket_col`` must be an array of (item name, value) structs with no nulls or duplicate items. The
    ``correlation`` is null with fewer than two baskets or if either item's values are constant.

    Baskets are not exploded into pairs. Each task reduces thousands of them at a time to centred moments, which are
    then pooled, so shuffle size grows with the number of distinct items and barely with the number of baskets.
    """
    blocks = materialize(
        _compute_block_moments(baskets.select(basket_col)), "block-moments"
    )
    n = col("n")
    pooled_means = blocks.groupBy("a", "b").agg(
        *(
            (F.sum(n * col(f"mean_{side}")) / F.sum(n)).alias(f"centre_{side}")
            for side in "ab"
        )
    )
    delta_a, delta_b = (col(f"mean_{side}") - col(f"centre_{side}") for side in "ab")

    def pool_moment(moment_col: str, delta_product: Column) -> Column:
        return F.sum(col(moment_col) + n * delta_product)

    norms = sqrt(pool_moment("squares_a", delta_a * delta_a)), sqrt(
        pool_moment("squares_b", delta_b * delta_b)
    )
    both_vary = exceeds_with_tolerance(
        F.min("min_a"), F.max("max_a")
    ) & exceeds_with_tolerance(F.min("min_b"), F.max("max_b"))
    correlation = when(
        both_vary,
        correlation_from_covariance(pool_moment("products", delta_a * delta_b), *norms),
    )
    return (
        join_null_safe(blocks, pooled_means, ["a", "b"])
        .groupBy("a", "b")
        .agg(F.sum(n).cast("bigint").alias("n"), correlation.alias("correlation"))
    )
