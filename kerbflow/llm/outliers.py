"""Robust distances using the minimum covariance determinant (MCD), for any number of groups.

Each group's estimate is the mean and covariance of the most concentrated 75% of its points, so
outliers in the other 25% cannot bias it. It is fitted with Rousseeuw and Van Driessen's
concentration steps (C-steps) from two initial estimates: the median and the mean. Each step is one
distributed aggregation over all groups, so no task has to hold an entire group.
"""

import functools
from collections.abc import Mapping
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    median,
    negative,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from kerbflow.llm.tables import materialize
from kerbflow.operators.joins import broadcast_if_small

# Relative width of a distance bucket. A C-step treats points in the same bucket as tied.
_SHELL_WIDTH = 0.005
# A run continues while each C-step lowers its log determinant by more than this.
_MIN_IMPROVEMENT = 0.01


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return a chi-square quantile using the Wilson-Hilferty approximation."""
    return (
        degrees_of_freedom
        * _wilson_hilferty_distribution(degrees_of_freedom).inv_cdf(probability) ** 3
    )


class RobustScatter:
    """MCD estimator for the columns in ``min_spreads``, grouped by the long column ``group``.

    Each column's variance is regularized by adding the square of its minimum spread. This keeps the
    covariance invertible when most points share a value, and sets how large a difference must be
    to matter.
    """

    def __init__(self, min_spreads: Mapping[str, float], support: float = 0.75):
        if not 0.5 <= support < 1 or min(min_spreads.values()) <= 0:
            raise ValueError(
                "needs a support from a half to below one, and spreads above zero"
            )
        self.names = list(min_spreads)
        self.spreads = list(min_spreads.values())
        self.support = support
        self.size = len(min_spreads)
        self._pairs = list(combinations_with_replacement(range(self.size), 2))
        self._moments = {
            "n": "1D",
            **{f"sum_{i}": name for i, name in enumerate(self.names)},
            **{
                f"sum_{i}_{j}": f"{self.names[i]} * {self.names[j]}"
                for i, j in self._pairs
            },
        }

    def fit(self, points: DataFrame) -> DataFrame:
        """Estimate each group's ``centre``, ``precision`` and ``log_det``.

        ``precision`` is the flattened inverse covariance, and ``log_det`` is the covariance's log
        determinant. Points are deduplicated first so that duplicates cannot dominate the estimate.
        """
        points = materialize(points.select("group", *self.names).distinct())
        unconverged = materialize(self._starts(points))
        iterations = []
        while not iterations or not unconverged.isEmpty():
            iterations.append(materialize(self._concentrate(points, unconverged)))
            unconverged = iterations[-1].filter(
                col("log_det") < col("last_log_det") - _MIN_IMPROVEMENT
            )
        estimate = struct("log_det", "centre", "precision")
        candidates = functools.reduce(DataFrame.unionByName, iterations)
        best = candidates.groupBy("group").agg(F.min(estimate).alias("best"))
        return materialize(best.select("group", "best.*"))

    def with_distances(
        self, points: DataFrame, estimates: DataFrame, how: str
    ) -> DataFrame:
        """Join ``estimates`` by group and add each point's squared Mahalanobis ``distance``."""
        # Estimates are wide, so scale the count to an equivalent number of narrow rows.
        lookup = broadcast_if_small(
            estimates, estimates.count() * (1 + self.size**2 // 8)
        )
        deviations = [f"({name} - centre[{i}])" for i, name in enumerate(self.names)]
        terms = (
            f"{1 + (i != j)} * precision[{i * self.size + j}] * {deviations[i]} * {deviations[j]}"
            for i, j in self._pairs
        )
        return points.join(lookup, "group", how).withColumn(
            "distance", expr(" + ".join(terms))
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        # Quantize values so the median's aggregation state is bounded by grid size, not group size.
        medians = (
            median(F.round(col(name) * 16 / spread)) * spread / 16
            for name, spread in zip(self.names, self.spreads)
        )
        group_stats = points.groupBy("group").agg(
            array(*medians).alias("median"), *self._sums()
        )
        initial_estimates = array(
            self._estimate(col("median"), lambda i, j: "0"),
            self._estimate(self._mean(), self._covariance),
        )
        initial_estimates = group_stats.select(
            "group", posexplode(initial_estimates).alias("start", "estimate")
        )
        return initial_estimates.select("group", "start", "estimate.*").withColumn(
            "log_det", lit(1e300)
        )

    def _concentrate(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run one C-step: refit on the points nearest to ``estimates``, bucketed by distance."""
        run_keys = ["group", "start", "last_log_det"]
        distances = self.with_distances(points, estimates, "inner")
        distances = distances.withColumn("last_log_det", col("log_det"))
        bucket = floor(log(col("distance") + 1e-3) / (2 * _SHELL_WIDTH)).alias("shell")
        buckets = distances.groupBy(*run_keys, bucket).agg(*self._sums())

        run_window = Window.partitionBy(*run_keys)
        n_points = F.sum("n").over(run_window)
        n_support = greatest(
            ceil(n_points * self.support), floor((n_points + self.size + 1) / 2)
        )
        n_closer = F.sum("n").over(run_window.orderBy("shell")) - col("n")
        weighted = buckets.withColumn(
            "weight", least(lit(1.0), (n_support - n_closer) / col("n"))
        )
        sums = (expr(f"sum(weight * {name})").alias(name) for name in self._moments)
        support_moments = weighted.filter("weight > 0").groupBy(*run_keys).agg(*sums)
        estimate = self._estimate(self._mean(), self._covariance).alias("estimate")
        return support_moments.select(*run_keys, estimate).select(
            *run_keys, "estimate.*"
        )

    def _sums(self) -> list[Column]:
        return [
            expr(f"sum({term})").alias(name) for name, term in self._moments.items()
        ]

    def _mean(self) -> Column:
        return array(*(expr(f"sum_{i} / n") for i in range(self.size)))

    def _covariance(self, i: int, j: int) -> str:
        """Return SQL for a support covariance entry, with the Gaussian consistency correction."""
        cutoff = chi_square_quantile(self.support, self.size) / (self.size + 2)
        correction = self.support / _wilson_hilferty_distribution(self.size + 2).cdf(
            cutoff ** (1 / 3)
        )
        return (
            f"{correction}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n"
        )

    def _estimate(self, centre: Column, covariance) -> Column:
        cells = (
            f"{covariance(i, j)} + {self.spreads[i] ** 2 * (i == j)}D"
            for i in range(self.size)
            for j in range(self.size)
        )
        return _invert_covariance(expr(f"array({', '.join(cells)})"), self.size, centre)


def _invert_covariance(matrix: Column, size: int, centre: Column) -> Column:
    """Invert a flattened covariance ``matrix`` using the sweep operator.

    Returns a struct of ``centre``, the inverse (``precision``) and the matrix's ``log_det``.
    """

    def sweep(state, k):
        cells = state.cells
        pivot = cells[k * size + k]

        def sweep_cell(cell, index):
            row, column = floor(index / size), index % size
            eliminated = cell - cells[row * size + k] * cells[k * size + column] / pivot
            scaled = when(row == column, -1 / pivot).otherwise(cell / pivot)
            return when((row == k) | (column == k), scaled).otherwise(eliminated)

        log_det = state.log_det + log(pivot)
        return struct(
            transform(cells, sweep_cell).alias("cells"), log_det.alias("log_det")
        )

    def to_estimate(state):
        precision = transform(state.cells, negative).alias("precision")
        return struct(centre.alias("centre"), precision, state.log_det.alias("log_det"))

    initial_state = struct(matrix, lit(0.0)).cast(
        "struct<cells: array<double>, log_det: double>"
    )
    return aggregate(sequence(lit(0), lit(size - 1)), initial_state, sweep, to_estimate)


def _wilson_hilferty_distribution(degrees_of_freedom: int) -> NormalDist:
    """Return the normal approximation to the cube root of a reduced chi-square variable."""
    variance = 2 / (9 * degrees_of_freedom)
    return NormalDist(1 - variance, variance**0.5)
