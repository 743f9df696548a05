"""Minimum covariance determinant (MCD) estimates for any number of strata at once. Built-in functions only.

A concentration step takes the ``support`` share of a stratum's points that lie nearest under its
current estimate, and makes their mean and covariance the next one. That lowers the determinant, and
steps are repeated until no stratum improves. Each step reads all points once: it sums their moments
by thin shells of distance, so only a bounded number of shells per stratum is shuffled and sorted.

Two starts run side by side, the ball around the coordinate medians and the classical estimate. The
one that ends with the smaller determinant wins.
"""

import math
from bisect import bisect
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callweave.functions.columns import collect_in_order
from callweave.operators.scaling import broadcast_if_small
from callweave.sources.folders import materialize

# A join on strata spreads badly, so estimates of up to this size are broadcast whatever the session's limit.
BROADCAST_BYTES = 16 * 1024 * 1024

_ESTIMATE_KEY_COLUMNS = ["stratum", "start"]
_SHRINKAGE_COLUMNS = ["centre", "scatter"]
_BINS_PER_LOG_UNIT = 64


def _chi_square_cdf(value: float, freedom: int) -> float:
    half = value / 2
    powers = (freedom / 2 + step for step in range(400))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def consistency_factor(support: float, dimension: int) -> float:
    """By how much the covariance of the central ``support`` share of a normal distribution is too small."""
    thousandths = bisect(
        range(1, 200_000),
        support,
        key=lambda step: _chi_square_cdf(step / 1000, dimension),
    )
    return support / _chi_square_cdf(thousandths / 1000, dimension + 2)


def squared_mahalanobis_distance(dimension: int) -> Column:
    """The squared Mahalanobis distance of ``point`` from ``centre`` under the flat matrix ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i * dimension + j}] * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimension), 2)
    )
    return F.greatest(F.expr(" + ".join(terms)), F.lit(0.0))


def _build_moment_expressions(dimension: int) -> dict[str, str]:
    """What to sum for a mean and a covariance, by column name."""
    pairs = combinations_with_replacement(range(dimension), 2)
    return {
        "n": "1D",
        **{f"sum_{i}": f"point[{i}]" for i in range(dimension)},
        **{f"sum_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs},
    }


def _with_precision_matrix(estimates: DataFrame, dimension: int) -> DataFrame:
    """``estimates`` with the ``precision`` and ``log_det`` of their flat ``scatter``, by sweeping every pivot."""
    row = f"(cell div {dimension})"
    column = f"(cell % {dimension})"
    pivot = f"state.matrix[k * {dimension + 1}]"
    swept = f"""
        aggregate(
            sequence(0, {dimension - 1}),
            named_struct('matrix', scatter, 'log_det', 0D),
            (state, k) -> named_struct(
                'matrix', transform(state.matrix, (entry, cell) -> case
                    when {row} = k and {column} = k then -1 / entry
                    when {row} = k or {column} = k then entry / {pivot}
                    else entry
                        - state.matrix[{row} * {dimension} + k] * state.matrix[k * {dimension} + {column}] / {pivot}
                end),
                'log_det', state.log_det + ln({pivot})),
            state -> named_struct('precision', transform(state.matrix, entry -> -entry), 'log_det', state.log_det))
    """
    return estimates.selectExpr("*", f"inline(array({swept}))")


def _estimate_from_moments(
    sums: DataFrame, noise: Sequence[float], inflation: float
) -> DataFrame:
    """Estimates from summed moments. The ``noise`` keeps a covariance invertible where most points agree."""
    dimension = len(noise)
    centre = [f"sum_{i} / n" for i in range(dimension)]
    scatter = [
        f"{inflation}D * (sum_{min(i, j)}_{max(i, j)} / n - sum_{i} * sum_{j} / n / n) + {(i == j) * noise[i] ** 2}D"
        for i, j in product(range(dimension), repeat=2)
    ]
    fitted = sums.selectExpr(
        "*",
        f"array({', '.join(centre)}) as centre",
        f"array({', '.join(scatter)}) as scatter",
    )
    return _with_precision_matrix(
        fitted.drop(*_build_moment_expressions(dimension)), dimension
    )


def _initialize_estimates(points: DataFrame, noise: Sequence[float]) -> DataFrame:
    dimension = len(noise)
    # Rounded to a fraction of their noise, coordinates have few values, so exact medians need little memory.
    medians = [
        f"median(rint(point[{i}] / {size / 8}D)) * {size / 8}D"
        for i, size in enumerate(noise)
    ]
    ball = [
        float(i == j) / noise[i] ** 2 for i, j in product(range(dimension), repeat=2)
    ]
    sums = points.groupBy("stratum").agg(
        *(
            F.expr(f"sum({moment})").alias(name)
            for name, moment in _build_moment_expressions(dimension).items()
        ),
        F.expr(f"array({', '.join(medians)})").alias("medians"),
    )
    classical = F.struct(F.lit("classical").alias("start"), "centre", "precision")
    median = F.struct(
        F.lit("median").alias("start"),
        F.col("medians").alias("centre"),
        F.lit(ball).alias("precision"),
    )
    starts = _estimate_from_moments(sums, noise, 1.0).select(
        "stratum", F.inline(F.array(classical, median))
    )
    return starts.withColumn("log_det", F.lit(math.inf))


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, noise: Sequence[float], support: float
) -> DataFrame:
    """The estimates after one step, each with the smallest ``log_det`` that it had before as ``earlier``."""
    moments = _build_moment_expressions(len(noise))
    shell = F.floor(
        F.log1p(squared_mahalanobis_distance(len(noise))) * _BINS_PER_LOG_UNIT
    )
    shells = (
        points.join(broadcast_if_small(estimates, BROADCAST_BYTES), "stratum")
        .groupBy(
            *_ESTIMATE_KEY_COLUMNS,
            F.least("log_det", "earlier").alias("earlier"),
            shell.alias("shell"),
        )
        .agg(
            *(F.expr(f"sum({moment})").alias(name) for name, moment in moments.items())
        )
    )
    whole = Window.partitionBy(*_ESTIMATE_KEY_COLUMNS)
    room = support * F.sum("n").over(whole) - (
        F.sum("n").over(whole.orderBy("shell")) - F.col("n")
    )
    # The outermost shell counts in part, which also treats tied points alike.
    inner = shells.withColumn("share", F.least(room / F.col("n"), F.lit(1.0))).where(
        "share > 0"
    )
    sums = inner.groupBy(*_ESTIMATE_KEY_COLUMNS, "earlier").agg(
        *(F.expr(f"sum(share * {name})").alias(name) for name in moments)
    )
    return _estimate_from_moments(sums, noise, consistency_factor(support, len(noise)))


def fit_robust_estimates(
    points: DataFrame, noise: Sequence[float], support: float, tolerance: float = 0.02
) -> DataFrame:
    """The ``centre``, flat ``scatter`` and ``precision``, and ``log_det`` of each ``stratum`` of stored ``points``.

    ``point`` is an array of finite doubles, and ``noise`` gives for each coordinate a spread too small to
    matter. Up to ``1 - support`` of a stratum may be outliers. Steps end when no log determinant falls
    by more than ``tolerance``.
    """
    estimates = materialize(
        _initialize_estimates(points, noise).withColumn("earlier", F.lit(math.inf))
    )
    while True:
        estimates = materialize(
            _run_concentration_step(points, estimates, noise, support)
        )
        if estimates.where(F.col("earlier") - F.col("log_det") > tolerance).isEmpty():
            best = F.min(F.struct("log_det", "centre", "precision", "scatter"))
            return materialize(
                estimates.groupBy("stratum")
                .agg(best.alias("best"))
                .select("stratum", "best.*")
            )


def shrink_estimates(
    paths: DataFrame, estimates: DataFrame, dimension: int, prior_points: float
) -> DataFrame:
    """The ``centre`` and ``precision`` for each ``path`` of nested strata, the widest first.

    ``estimates`` have their ``count`` of points. Each is blended with the result for the stratum around it, which
    weighs as much as ``prior_points``. So a stratum comes to speak for itself gradually as it grows.
    """
    weight = f"(own.count / (own.count + {prior_points}D))"
    blends = (
        f"zip_with(own.{name}, wider.{name}, (a, b) -> b + {weight} * (a - b)) as {name}"
        for name in _SHRINKAGE_COLUMNS
    )
    return (
        paths.select("path", F.posexplode("path").alias("level", "stratum"))
        .join(estimates, "stratum")
        .groupBy("path")
        .agg(
            collect_in_order(F.struct("count", *_SHRINKAGE_COLUMNS), "level").alias(
                "levels"
            )
        )
        .withColumn(
            "blend",
            F.expr(
                f"aggregate(levels, levels[0], (wider, own) -> (own.count, {', '.join(blends)}))"
            ),
        )
        .select("path", "blend.*")
        .transform(_with_precision_matrix, dimension)
        .select("path", "centre", "precision")
    )
