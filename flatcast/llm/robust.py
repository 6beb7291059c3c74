"""Minimum-covariance-determinant estimates for many groups at once, in SQL (Rousseeuw and Van Driessen, 1999).

The fit starts from each group's medians and quartiles. A concentration step then takes the
share of the group that is nearest to the last estimate and estimates again from it, which
lowers the determinant, until it no longer does.

No group is ever gathered or sorted. A step sums moments into fine bins of distance and takes
the nearest bins, the last of them in part, so it costs one partially aggregated pass.

A model is a row per ``peers`` group: ``n_points``, ``log_det``, the centre ``m{i}`` and the
upper triangle ``s{i}_{j}`` of the negated inverse of the scatter matrix.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, least, lit, log1p

from flatcast.operators.lookups import join_lookup
from flatcast.sources.workspace import materialize

SUPPORT_FRACTION = 0.75

_MAX_ITERATIONS = 30
_LOG_DET_TOLERANCE = 0.01
_BINS_PER_LOG_DISTANCE = 32
# The distance between the quartiles of a standard normal distribution.
_NORMAL_IQR = 1.349


def fit_mcd(
    points: DataFrame, least_spreads: Sequence[float], support: float = SUPPORT_FRACTION
) -> DataFrame:
    """Materialize the model of each group of materialized points (``peers``, ``x0``, ``x1``, ...).

    Up to ``1 - support`` of a group may be outliers without moving its model. The square of each
    least spread is added to its coordinate's variance: where most points share a value, the
    scatter would be singular and the slightest difference an outlier.
    """
    if not 0.5 <= support < 1 or min(least_spreads) <= 0:
        raise ValueError(
            "The support must be from 0.5 to below 1, and the least spreads positive."
        )
    models = materialize(
        _invert_scatter_matrices(
            _init_from_quartiles(points, least_spreads), least_spreads
        )
    )
    for step in range(_MAX_ITERATIONS):
        placed = join_lookup(points, models, "peers", uses="n_points")
        models = materialize(
            _invert_scatter_matrices(
                _run_concentration_step(placed, len(least_spreads), support),
                least_spreads,
            )
        )
        if (
            step
            and models.filter(
                col("last_log_det") - col("log_det") > _LOG_DET_TOLERANCE
            ).isEmpty()
        ):
            break
    return models.drop("last_log_det")


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """The squared Mahalanobis distance of a point that is joined to its model."""
    terms = (
        f"{1 + (i != j)} * s{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
        for i, j in _upper_triangle_indices(dimensions)
    )
    return expr(f"abs({' + '.join(terms)})")


def chi_square_quantile(share: float, freedom: int) -> float:
    """The squared distance within which that share of normally distributed points lies, by bisection."""
    low, high = 0.0, 100.0 + 4 * freedom
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, freedom) < share
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, freedom: int) -> float:
    powers = (freedom / 2 + term for term in range(500))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def _init_from_quartiles(
    points: DataFrame, least_spreads: Sequence[float]
) -> DataFrame:
    """Quartiles are exact on a grid of a quarter of the least spread, where a group has few distinct values."""
    axes = range(len(least_spreads))
    quartiles = (
        expr(
            f"percentile(rint(x{i} / {spread / 4}D) * {spread / 4}D, array(0.25, 0.5, 0.75)) AS q{i}"
        )
        for i, spread in enumerate(least_spreads)
    )
    variances = [f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2)" for i in axes]
    return (
        points.groupBy("peers")
        .agg(count("*").alias("n_points"), *quartiles)
        .selectExpr(
            "peers",
            "n_points",
            *(f"q{i}[1] AS m{i}" for i in axes),
            *(
                f"{variances[i] if i == j else '0D'} AS s{i}_{j}"
                for i, j in _upper_triangle_indices(len(axes))
            ),
        )
    )


def _run_concentration_step(
    placed: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Mean and covariance of each group's nearest points, scaled to be right for normally distributed ones."""
    axes = range(dimensions)
    pairs = _upper_triangle_indices(dimensions)
    moments = {f"m{i}": f"x{i}" for i in axes} | {
        f"p{i}_{j}": f"x{i} * x{j}" for i, j in pairs
    }
    group = ["peers", "n_points", "log_det"]
    distance_bin = floor(
        _BINS_PER_LOG_DISTANCE * log1p(squared_mahalanobis_distance(dimensions))
    ).alias("bin")
    sums = (expr(f"sum({value}) AS {name}") for name, value in moments.items())
    bins = placed.groupBy(*group, distance_bin).agg(count("*").alias("n"), *sums)

    nearer = F.sum("n").over(Window.partitionBy("peers").orderBy("bin")) - col("n")
    part = least(lit(1.0), (ceil(support * col("n_points")) - nearer) / col("n"))
    means = (expr(f"sum(part * {name}) / sum(part * n) AS {name}") for name in moments)
    consistency = support / _chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    return (
        bins.withColumn("part", part)
        .filter("part > 0")
        .groupBy(*group)
        .agg(*means)
        .selectExpr(
            "peers",
            "n_points",
            "log_det AS last_log_det",
            *(f"m{i}" for i in axes),
            *(
                f"{consistency}D * (p{i}_{j} - m{i} * m{j}) AS s{i}_{j}"
                for i, j in pairs
            ),
        )
    )


def _invert_scatter_matrices(
    models: DataFrame, least_spreads: Sequence[float]
) -> DataFrame:
    """Sweep each scatter matrix on every pivot, which leaves its negated inverse and gives its determinant."""

    def entry(i: int, j: int) -> str:
        return f"s{min(i, j)}_{max(i, j)}"

    def swept(i: int, j: int, k: int) -> str:
        if k in (i, j):
            return f"{'-1' if i == j else entry(i, j)} / {entry(k, k)}"
        return f"{entry(i, j)} - {entry(i, k)} * {entry(k, j)} / {entry(k, k)}"

    floored = {
        entry(i, i): expr(f"{entry(i, i)} + {spread**2}D")
        for i, spread in enumerate(least_spreads)
    }
    models = models.withColumns(floored | {"log_det": lit(0.0)})
    pairs = _upper_triangle_indices(len(least_spreads))
    others = [
        name
        for name in models.columns
        if name not in {"log_det", *(entry(i, j) for i, j in pairs)}
    ]
    for k in range(len(least_spreads)):
        entries = (f"{swept(i, j, k)} AS {entry(i, j)}" for i, j in pairs)
        models = models.selectExpr(
            *others, f"log_det + ln({entry(k, k)}) AS log_det", *entries
        )
    return models
