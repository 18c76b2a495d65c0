"""Aggregates for correlation and linear regression. Rows where either variable is null are skipped."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    greatest,
    least,
    lit,
    regr_avgx,
    regr_avgy,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tillscope.functions.arithmetic import SIGNIFICANT_DIGITS

# Predictors are treated as collinear if the determinant of their correlation matrix is below this threshold.
_MIN_DETERMINANT = 1e-11

Matrix = Sequence[Sequence[Column]]


def exceeds_with_tolerance(low: Column, high: Column) -> Column:
    """Check whether ``high`` exceeds ``low`` by more than the tolerance for floating-point summation error."""
    return high - low > greatest(F.abs(low), F.abs(high)) * 10.0**-SIGNIFICANT_DIGITS


def varies(value: Column) -> Column:
    """Aggregate: check whether the values differ beyond floating-point tolerance; null if there are none."""
    return exceeds_with_tolerance(
        F.min(value).cast("double"), F.max(value).cast("double")
    )


def correlation_from_covariance(
    covariance: Column, stddev_x: Column, stddev_y: Column
) -> Column:
    """Divide a covariance by two positive standard deviations, clamping to [-1, 1] to absorb rounding error."""
    return greatest(
        least(try_divide(covariance, stddev_x * stddev_y), lit(1.0)), lit(-1.0)
    )


def _complete_pairs(x: Column, y: Column) -> tuple[Column, Column]:
    return when(y.isNotNull(), x), when(x.isNotNull(), y)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: compute Pearson's r; null for fewer than two pairs or a constant input, where ``corr`` would raise."""
    x, y = _complete_pairs(x, y)
    return when(
        varies(x) & varies(y),
        correlation_from_covariance(covar_pop(x, y), stddev_pop(x), stddev_pop(y)),
    )


def regression_slope(x: Column, y: Column) -> Column:
    """Aggregate: compute the least-squares slope of y on x; null unless x varies."""
    x, y = _complete_pairs(x, y)
    return when(varies(x), try_divide(covar_pop(x, y), var_pop(x)))


def regression_prediction(x: Column, y: Column, at: Column) -> Column:
    """Aggregate: predict y from the least-squares line at x = ``at``, a constant or another aggregate."""
    return regr_avgy(y, x) + regression_slope(x, y) * (at - regr_avgx(y, x))


def _determinant(matrix: Matrix) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def safe_determinant(covariances: Matrix) -> Column:
    """Return the determinant of a 3x3 covariance matrix, or null if the predictors are collinear."""
    determinant = _determinant(covariances)
    variance_product = covariances[0][0] * covariances[1][1] * covariances[2][2]
    return when(determinant > _MIN_DETERMINANT * variance_product, determinant)


def solve_3x3(
    covariances: Matrix, target_covariances: Sequence[Column], determinant: Column
) -> list[Column]:
    """Solve for the least-squares coefficients of three predictors using Cramer's rule."""
    return [
        _determinant([*covariances[:i], target_covariances, *covariances[i + 1 :]])
        / determinant
        for i in range(3)
    ]
