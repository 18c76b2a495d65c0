"""A log-linear demand model fitted across many time series.

    log(1 + demand) = series level + features * pool coefficients

Series in the same pool, such as one family across all stores, share coefficients, so even a short series gets full
weekly and yearly seasonality. The level is fitted per series, with recent days weighted most. Fitting takes two
grouped aggregations and the model is stored as two tables, so it scales to any number of series.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    try_divide,
)

from tillscope.operators.joins import join_null_safe
from tillscope.operators.regression import ridge_by_group
from tillscope.operators.salting import SaltedGroups
from tillscope.sources.parquet import write_table
from tillscope.sources.scratch import materialize, scratch_scope

# Column holding the forecast origin, the first day to forecast. Only earlier days are used for training.
ORIGIN = "origin"

# Shrinks coefficients estimated from few rows, such as those of a rare family, towards zero.
RIDGE_PENALTY = 5.0

# Keeps exponentials within the range of a double.
_MAX_EXPONENT = 600.0

_FIRST_ORIGIN = "_first_origin"


@dataclass(frozen=True)
class DemandSpec:
    """The target, grouping keys and features of a demand model.

    ``features`` are never null and are computed from the date and the columns in ``inputs``.
    ``half_lives`` maps each forecast column to the half-life, in days, of the weights used to fit its level.
    """

    target: str
    series: tuple[str, ...]
    pool: tuple[str, ...]
    inputs: tuple[str, ...]
    features: Mapping[str, Column]
    half_lives: Mapping[str, float]

    def effect(self) -> Column:
        """Return the dot product of features and coefficients. Rows must be joined with their pool's coefficients."""
        return sum(
            feature * col("coefficients")[i]
            for i, feature in enumerate(self.features.values())
        )


def _decay_weights(age: Column, spec: DemandSpec) -> list[Column]:
    """Return the weights for a row ``age`` days old: 1 for the unweighted mean, then one decay weight per half-life."""
    return [
        lit(1.0),
        *(
            F.pow(0.5, least(age / days, lit(_MAX_EXPONENT)))
            for days in spec.half_lives.values()
        ),
    ]


def _sum_name(term: str, weighting: int = 0) -> str:
    return f"_sum_{weighting}_{term}"


def _mean(term: str, weighting: int = 0) -> Column:
    return try_divide(_sum_name(term, weighting), _sum_name("weight", weighting))


def _expand_to_later_origins(df: DataFrame, origins: Column) -> DataFrame:
    """Replicate each row for its own origin and every later one."""
    exploded = df.withColumnRenamed(ORIGIN, _FIRST_ORIGIN).withColumn(
        ORIGIN, explode(origins)
    )
    return exploded.filter(col(ORIGIN) >= col(_FIRST_ORIGIN))


def _compute_series_sums(
    history: DataFrame, spec: DemandSpec, origins: Column | None
) -> DataFrame:
    """Compute per-series weighted sums of 1, ``y`` and each feature, for each of the ``_decay_weights``.

    Later origins reuse the sums of earlier ones, decayed by the days between them, instead of reaggregating their rows.
    """
    terms = {"weight": lit(1.0), "y": col("y"), **spec.features}

    def aggregate(
        df: DataFrame, date_col: str, term_col: Callable[[str, int], str]
    ) -> DataFrame:
        weights = {
            f"_weight_{i}": w
            for i, w in enumerate(_decay_weights(datediff(ORIGIN, date_col), spec))
        }
        agg_exprs = [
            F.sum(col(weight_col) * col(term_col(term, i))).alias(_sum_name(term, i))
            for i, weight_col in enumerate(weights)
            for term in terms
        ]
        return df.withColumns(weights).groupBy(*spec.series).agg(*agg_exprs)

    with_terms = history.withColumns(
        {f"_term_{term}": value for term, value in terms.items()}
    )
    sums = aggregate(with_terms, "date", lambda term, _: f"_term_{term}")
    return (
        sums
        if origins is None
        else aggregate(
            _expand_to_later_origins(sums, origins), _FIRST_ORIGIN, _sum_name
        )
    )


def _fit_effects(
    history: DataFrame, sums: DataFrame, spec: DemandSpec, origins: Column | None
) -> DataFrame:
    """Fit each pool's coefficients from within-series variation only.

    Giving each series' mean row a negative weight removes between-series variation from the normal equations.
    This is equivalent to demeaning every row, but avoids a join.
    """
    grouped = history.groupBy(*spec.pool, "date", *spec.inputs)
    samples = grouped.agg(count("*").alias("weight"), avg("y").alias("y")).withColumns(
        dict(spec.features)
    )
    samples = samples if origins is None else _expand_to_later_origins(samples, origins)
    mean_cols = [_mean(term).alias(term) for term in ("y", *spec.features)]
    means = sums.select(
        *spec.pool, (-col(_sum_name("weight"))).alias("weight"), *mean_cols
    )
    train_df = samples.unionByName(means, allowMissingColumns=True)
    return ridge_by_group(train_df, spec.pool, list(spec.features), RIDGE_PENALTY)


def _fit_levels(sums: DataFrame, effects: DataFrame, spec: DemandSpec) -> DataFrame:
    """Fit series levels as weighted mean residuals. By linearity, each equals the residual of the weighted mean row."""

    def compute_level(weighting: int) -> Column:
        effect = sum(
            _mean(name, weighting) * col("coefficients")[i]
            for i, name in enumerate(spec.features)
        )
        return _mean("y", weighting) - effect

    levels = array(*(compute_level(i + 1) for i in range(len(spec.half_lives)))).alias(
        "levels"
    )
    return join_null_safe(sums, effects, spec.pool).select(
        *spec.series, levels, _mean("y").alias("mean_log_demand")
    )


@dataclass(frozen=True)
class DemandModel:
    """A fitted model: ``effects`` has one row per pool and ``levels`` one per series."""

    spec: DemandSpec
    effects: DataFrame
    levels: DataFrame

    @classmethod
    def train(
        cls, df: DataFrame, spec: DemandSpec, path: str, origins: Column | None = None
    ) -> "DemandModel":
        """Fit on the rows dated before their origin, save the model under ``path`` and reload it.

        Null targets are skipped, as are negative ones, which represent returns rather than demand.

        Given an array of ``origins``, one model is fitted per origin. The origin must then be a series and pool key,
        and each row must appear once, tagged with the first origin after its date. It is also used for later origins.
        """
        target = col(spec.target)
        history = df.filter((col("date") < col(ORIGIN)) & (target >= 0)).withColumn(
            "y", log1p(target)
        )
        with scratch_scope():
            sums = materialize(
                _compute_series_sums(history, spec, origins), "series-sums"
            )
            coefficients = _fit_effects(history, sums, spec, origins).withColumn(
                "features", lit(list(spec.features))
            )
            effects = write_table(coefficients, f"{path}/effects")
            write_table(_fit_levels(sums, effects, spec), f"{path}/levels")
        return cls.load(df.sparkSession, spec, path)

    @classmethod
    def load(cls, spark: SparkSession, spec: DemandSpec, path: str) -> "DemandModel":
        """Load a model saved by ``train``. ``spec`` must match the one used for training."""
        return cls(
            spec,
            spark.read.parquet(f"{path}/effects"),
            spark.read.parquet(f"{path}/levels"),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the forecast columns, which are finite and non-negative.

        An unseen series falls back to its pool's mean level, or to the mean log demand across series if the pool is
        also unseen. ``df`` is scanned twice so that skewed series can be salted across tasks.
        """
        spec = self.spec
        mean_levels = array(
            *(avg(col("levels")[i]) for i in range(len(spec.half_lives)))
        )
        pool_levels = self.levels.groupBy(*spec.pool).agg(
            mean_levels.alias("_pool_levels")
        )
        joined = SaltedGroups(df, spec.series, df.columns).look_up(self.levels)
        joined = join_null_safe(
            joined,
            join_null_safe(self.effects, pool_levels, spec.pool),
            spec.pool,
            "left",
        )
        global_mean = self.levels.select(avg("mean_log_demand")).scalar()
        joined = joined.withColumns(
            {"levels": coalesce("levels", "_pool_levels"), "_effect": spec.effect()}
        )

        def forecast(i: int) -> Column:
            exponent = coalesce(col("levels")[i] + col("_effect"), global_mean)
            return expm1(least(greatest(exponent, lit(0.0)), lit(_MAX_EXPONENT)))

        return joined.select(
            *df.columns,
            *(forecast(i).alias(name) for i, name in enumerate(spec.half_lives)),
        )
