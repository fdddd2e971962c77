"""Minimum covariance determinant (MCD) estimation per cohort, using only DataFrame functions.

The MCD is the mean and covariance of the fixed-size subset of points whose covariance has the
smallest determinant, which makes it robust to outliers. It is fitted with concentration steps
(Rousseeuw and Van Driessen, 1999): select the points nearest to the current estimate and refit.
A small variance is added to each coordinate as regularization (Boudt et al., 2020), which keeps
the matrix invertible when most points share the same value.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from math import sqrt
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    log1p,
    struct,
)

from shelfrank.operators.skew import broadcast_if_small, join_lookup
from shelfrank.session import materialize

_BINS_PER_LOG_UNIT = 32
_LOG_DET_TOLERANCE = 0.02
_IQR_IN_SIGMAS = 1.349

# An estimate row is about ten times wider than the rows the broadcast threshold assumes.
_ESTIMATE_WIDTH = 10


def _upper_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_dims), 2))


def consistency_factor(n_dims: int, support: float) -> float:
    """Return the variance ratio of a normal distribution to its central ``support`` fraction.

    The chi-squared quantile and CDF both use the Wilson-Hilferty approximation.
    """
    normal = NormalDist()
    quantile_var = 2 / (9 * n_dims)
    cdf_var = 2 / (9 * (n_dims + 2))
    quantile = (
        n_dims * (1 - quantile_var + normal.inv_cdf(support) * sqrt(quantile_var)) ** 3
    )
    return support / normal.cdf(
        ((quantile / (n_dims + 2)) ** (1 / 3) - 1 + cdf_var) / sqrt(cdf_var)
    )


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``center`` under ``precision``."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * n_dims + j}]"
        f" * (point[{i}] - center[{i}]) * (point[{j}] - center[{j}])"
        for i, j in _upper_triangle_indices(n_dims)
    )
    return expr(" + ".join(terms))


def _invert_covariance(estimates: DataFrame, n_dims: int) -> DataFrame:
    """Replace row-major ``covariance`` with ``precision`` and ``log_det``, using Gauss-Jordan."""
    pivot = f"state.m[k * {n_dims + 1}]"
    row_entry = f"state.m[i - i % {n_dims} + k]"
    column_entry = f"state.m[k * {n_dims} + i % {n_dims}]"
    inverse = expr(f"""
        aggregate(
            sequence(0, {n_dims - 1}),
            named_struct('m', covariance, 'log_det', 0D),
            (state, k) -> named_struct(
                'm', transform(state.m, (x, i) -> CASE
                    WHEN i = k * {n_dims + 1} THEN 1 / x
                    WHEN i div {n_dims} = k THEN x / {pivot}
                    WHEN i % {n_dims} = k THEN -x / {pivot}
                    ELSE x - {row_entry} * {column_entry} / {pivot} END),
                'log_det', state.log_det + ln({pivot})))""")
    columns = {"precision": col("inverse.m"), "log_det": col("inverse.log_det")}
    return (
        estimates.withColumn("inverse", inverse)
        .withColumns(columns)
        .drop("covariance", "inverse")
    )


def _covariance_sql(entries: dict[tuple[int, int], str], noise: Sequence[float]) -> str:
    """Build SQL for a symmetric matrix from its upper triangle, plus diagonal noise variance."""
    cells = (
        f"{entries.get((min(i, j), max(i, j)), '0D')} + {(i == j) * noise[i] ** 2}D"
        for i in range(len(noise))
        for j in range(len(noise))
    )
    return f"array({', '.join(cells)})"


def _initial_estimates(
    points: DataFrame, noise: Sequence[float], min_points: int
) -> DataFrame:
    """Compute two initial estimates per cohort: mean with covariance, and median with IQR."""
    axes = range(len(noise))
    covariances = {
        (i, j): f"covar_pop(point[{i}], point[{j}])"
        for i, j in _upper_triangle_indices(len(noise))
    }
    quartiles = [
        f"percentile_approx(point[{i}], array(0.25, 0.5, 0.75), 1000)" for i in axes
    ]
    iqr_variances = {
        (i, i): f"pow(({q}[2] - {q}[0]) / {_IQR_IN_SIGMAS}D, 2)"
        for i, q in enumerate(quartiles)
    }
    means = ", ".join(f"avg(point[{i}])" for i in axes)
    medians = ", ".join(f"{q}[1]" for q in quartiles)
    estimate_exprs = (
        f"named_struct('start', {start}, 'center', array({center}),"
        f" 'covariance', {_covariance_sql(cells, noise)})"
        for start, (center, cells) in enumerate(
            [(means, covariances), (medians, iqr_variances)]
        )
    )
    cohorts = points.groupBy("cohort").agg(
        count("*").alias("n"),
        expr(f"array({', '.join(estimate_exprs)})").alias("guesses"),
    )
    eligible_cohorts = cohorts.filter(col("n") >= min_points)
    return _invert_covariance(
        eligible_cohorts.select("cohort", inline("guesses")), len(noise)
    )


def _concentration_step(
    points: DataFrame, noise: Sequence[float], support: float
) -> DataFrame:
    """Refit each estimate on its nearest points, in one pass and without sorting the points.

    Points are pre-aggregated into narrow distance bins before the shuffle. The nearest bins get
    full weight, and the bin on the support boundary gets a fractional weight.
    """
    n_dims = len(noise)
    group_keys = ("cohort", "start", "before")
    moments = {f"x{i}": f"point[{i}]" for i in range(n_dims)}
    moments |= {
        f"x{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in _upper_triangle_indices(n_dims)
    }
    distance_bin = floor(_BINS_PER_LOG_UNIT * log1p(squared_distance(n_dims))).alias(
        "shell"
    )
    bins = points.groupBy(
        "cohort", "start", col("log_det").alias("before"), distance_bin
    ).agg(
        count("*").alias("n"),
        *(expr(f"sum({sql}) AS {name}") for name, sql in moments.items()),
    )

    window = Window.partitionBy(*group_keys)
    n_closer = F.sum("n").over(window.orderBy("shell")) - col("n")
    weight = least(lit(1.0), (support * F.sum("n").over(window) - n_closer) / col("n"))
    means = (
        bins.withColumn("weight", weight)
        .filter("weight > 0")
        .groupBy(*group_keys)
        .agg(
            *(
                expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
                for name in moments
            )
        )
    )

    factor = consistency_factor(n_dims, support)
    scatter = {
        (i, j): f"{factor}D * (x{i}_{j} - x{i} * x{j})"
        for i, j in _upper_triangle_indices(n_dims)
    }
    center = array(*(f"x{i}" for i in range(n_dims))).alias("center")
    estimates = means.select(
        *group_keys, center, expr(_covariance_sql(scatter, noise)).alias("covariance")
    )
    not_converged = F.abs(col("before") - col("log_det")) > _LOG_DET_TOLERANCE
    return (
        _invert_covariance(estimates, n_dims)
        .withColumn("moving", not_converged)
        .drop("before")
    )


def with_estimates(
    df: DataFrame, estimates: DataFrame, max_estimates: int, how: str
) -> DataFrame:
    """Join ``df`` to at most ``max_estimates`` estimates on ``cohort``, tolerating key skew."""
    return join_lookup(
        df,
        broadcast_if_small(estimates, max_estimates * _ESTIMATE_WIDTH),
        "cohort",
        how,
    )


def fit_mcd(
    points: DataFrame,
    noise: Sequence[float],
    *,
    support: float = 0.75,
    min_points: int = 50,
    max_steps: int = 20,
) -> DataFrame:
    """Estimate ``center``, ``precision`` and ``log_det`` for each ``cohort`` from all its points.

    ``point`` is an array of finite doubles, and ``noise`` is the positive standard deviation added
    to each coordinate. Of two initializations, the fit with the smaller final determinant is
    returned; as with any fast MCD, it may be a local minimum. Cohorts with fewer than
    ``min_points`` points are omitted.
    """
    if not 0.5 <= support < 1 or min(noise) <= 0:
        raise ValueError(
            "support must be at least 0.5 and below 1, and the noise positive"
        )
    initial_fits = _initial_estimates(points, noise, min_points)
    fits = active = materialize(initial_fits.withColumn("moving", lit(True)))
    converged = fits.limit(0)
    for _ in range(max_steps):
        if not (n_active := active.count()):
            break
        joined = with_estimates(points, active, n_active, "inner")
        fits = materialize(_concentration_step(joined, noise, support))
        active = fits.filter("moving")
        converged = converged.unionByName(fits.filter("NOT moving"))
    best_fit = F.min(struct("log_det", "center", "precision")).alias("best")
    return materialize(
        converged.unionByName(active)
        .groupBy("cohort")
        .agg(best_fit)
        .select("cohort", "best.*")
    )
