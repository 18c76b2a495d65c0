"""Ridge regression per group, for groups of any size."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, struct, to_json


def ridge_by_group(
    df: DataFrame, by: Sequence[str], features: Sequence[str], penalty: float
) -> DataFrame:
    """Return each group's ridge ``coefficients`` for ``y`` on ``features``, weighting rows by ``weight``.

    No intercept is fitted, and values must not be null. Each task accumulates one small cross-product matrix per
    group, and only those matrices are shuffled.
    """
    columns = [*features, "y"]
    n_cols = len(features) + 1

    def compute_cross_products(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        sums = defaultdict(float)
        for batch in batches:
            for group, group_pdf in batch.groupby("group"):
                values = group_pdf[columns].to_numpy(dtype=float)
                sums[group] += (values.T * group_pdf["weight"].to_numpy()) @ values
        if sums:
            yield pd.DataFrame(
                {
                    "group": list(sums),
                    "products": [matrix.ravel() for matrix in sums.values()],
                }
            )

    def solve_normal_equations(partial_sums: pd.DataFrame) -> pd.DataFrame:
        products = (
            np.stack(partial_sums["products"]).sum(axis=0).reshape(n_cols, n_cols)
        )
        coefficients = np.linalg.solve(
            products[:-1, :-1] + penalty * np.eye(n_cols - 1), products[:-1, -1]
        )
        return pd.DataFrame(
            {"group": [partial_sums["group"].iloc[0]], "coefficients": [coefficients]}
        )

    # Serialise the keys as JSON, because pandas would convert null keys to NaN and large ones to floats.
    return (
        df.select(to_json(struct(*by)).alias("group"), "weight", *columns)
        .mapInPandas(compute_cross_products, "group string, products array<double>")
        .groupBy("group")
        .applyInPandas(
            solve_normal_equations, "group string, coefficients array<double>"
        )
        .select(from_json("group", df.select(*by).schema).alias("keys"), "coefficients")
        .select("keys.*", "coefficients")
    )
