"""Mahalanobis distances from minimum-covariance-determinant estimates, in built-in functions.

The estimate of a group is the mean and covariance of its tightest `support` share of rows, so
outliers cannot widen it. It is found by concentration steps (Rousseeuw and Van Driessen, 1999):
take the rows closest to the current estimate, and estimate again from them. Two fixed starts run
side by side, the plain moments and the medians, and the lower determinant wins.

Each step is one aggregation over all rows, by group and by thin shell of distance. Only the sums of
the shells are ever sorted, so a group may be of any size, and nothing is fetched from the cluster.
"""

import math
from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log1p, min_by, struct

from balcao.operators.joins import lookup, annotate_hot_keys
from balcao.sources.scratch import stash

# A shell spans about 3% of a squared distance. The shell in which the support ends counts in part.
_SHELLS_PER_LOG_UNIT = 32
_REWEIGHTING_QUANTILE = 0.975
# The floor under a variance is doubled for a group of this many rows, and more for a smaller one.
_SMALL_GROUP = 30
_STANDARD_NORMAL_IQR = 1.349


def chi_square_cdf(value: float, degrees: int) -> float:
    """The share of a chi-square distribution that lies below a positive value."""
    shape, half = degrees / 2, value / 2
    logs = (
        (shape + n) * math.log(half) - half - math.lgamma(shape + n + 1)
        for n in range(500)
    )
    return sum(map(math.exp, logs))


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value below which a share of a chi-square distribution lies."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


def compute_robust_distances(
    rows: DataFrame,
    spread_floors: Mapping[str, float],
    support: float = 0.6,
    steps: int = 5,
) -> DataFrame:
    """Add `squared_distance` from the estimate of the row's `group`, an integer that is never null.

    The variables are the keys of `spread_floors`. Each floor is a standard deviation that is added
    to the variable's own, which keeps the covariance regular when a variable is mostly constant.
    Only rows whose `fit` is true shape the estimates; in a group without any, distances are null.
    `rows` is read once per step, so it should be a stored table.
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support must be at least a half, and less than all.")
    space = _LinearAlgebraSql(list(spread_floors.values()))
    renamed = [f"`{name}` AS x{index}" for index, name in enumerate(spread_floors)]
    points = annotate_hot_keys(rows, ["group"]).selectExpr("*", *renamed)
    fitted = points.filter("fit").select("group", *space.variables)

    estimates = stash(space.starts(fitted))
    for _ in range(steps):
        estimates = stash(space.concentrate(fitted, estimates, support))
    tightest = min_by(struct(*space.parameters), struct("log_determinant", "start"))
    best = (
        estimates.groupBy("group").agg(tightest.alias("best")).select("group", "best.*")
    )
    final = stash(space.reweight(fitted, best))
    return space.distances(points, final, "left").select(
        *rows.columns, "squared_distance"
    )


class _LinearAlgebraSql:
    """SQL for the linear algebra of a few variables `x0`, `x1` and so on.

    An estimate has the means `m0`..., and the upper triangle `c0_0`, `c0_1`... of the negated
    inverse of the covariance. Sums of rows have `n`, `s0`... and the sums of products `s0_0`...
    """

    def __init__(self, floors: list[float]):
        self._floors = floors
        self._axes = range(len(floors))
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self.variables = [f"x{i}" for i in self._axes]
        self.parameters = [f"m{i}" for i in self._axes] + [
            f"c{i}_{j}" for i, j in self._pairs
        ]
        self._summands = (
            {"n": "1D"}
            | {f"s{i}": f"x{i}" for i in self._axes}
            | {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._pairs}
        )

    def starts(self, points: DataFrame) -> DataFrame:
        """Two first estimates per group: from all its rows, and from its medians and quartiles."""
        # Rounding leaves each exact percentile only a few hundred distinct values to count.
        quartiles = (
            expr(f"percentile(rint(x{i} * 100) / 100, array(0.25, 0.5, 0.75)) AS q{i}")
            for i in self._axes
        )
        summary = points.groupBy("group").agg(*self._sums(), *quartiles)
        plain = self._moments(summary.withColumn("start", lit(0)), 1.0)
        spreads = [
            f"pow((q{i}[2] - q{i}[0]) / {_STANDARD_NORMAL_IQR}D, 2)" for i in self._axes
        ]
        central = summary.selectExpr(
            "group",
            "1 AS start",
            "n",
            *(f"q{i}[1] AS m{i}" for i in self._axes),
            *(f"{spreads[i] if i == j else '0D'} AS c{i}_{j}" for i, j in self._pairs),
        )
        return self._invert(plain.unionByName(central))

    def concentrate(
        self, points: DataFrame, estimates: DataFrame, support: float
    ) -> DataFrame:
        """Estimate again from the `support` share of rows that are closest to each estimate."""
        shell = F.floor(log1p("squared_distance") * _SHELLS_PER_LOG_UNIT).alias("shell")
        by_shell = self.distances(points, estimates).groupBy("group", "start", shell)
        own = "PARTITION BY `group`, start"
        missing = (
            f"{support}D * sum(n) OVER ({own}) - sum(n) OVER ({own} ORDER BY shell) + n"
        )
        shells = by_shell.agg(*self._sums()).selectExpr(
            "*", f"least(({missing}) / n, 1) AS used"
        )
        sums = (expr(f"sum(used * {name}) AS {name}") for name in self._summands)
        closest = shells.filter("used > 0").groupBy("group", "start").agg(*sums)
        return self._invert(self._moments(closest, self._consistency(support)))

    def reweight(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Estimate again from all rows that are not far out, which is more precise."""
        limit = chi_square_quantile(_REWEIGHTING_QUANTILE, len(self._axes))
        near = self.distances(points, estimates).filter(
            col("squared_distance") <= limit
        )
        sums = near.groupBy("group").agg(*self._sums()).withColumn("start", lit(0))
        return self._invert(
            self._moments(sums, self._consistency(_REWEIGHTING_QUANTILE))
        )

    def distances(
        self, points: DataFrame, estimates: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Each point with each estimate of its group, and the `squared_distance` between them."""
        terms = (
            f"{-1 if i == j else -2} * c{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
            for i, j in self._pairs
        )
        joined = lookup(points, estimates, "group", how)
        return joined.selectExpr("*", f"{' + '.join(terms)} AS squared_distance")

    def _sums(self) -> list[Column]:
        return [
            expr(f"sum({summand}) AS {name}")
            for name, summand in self._summands.items()
        ]

    def _consistency(self, share: float) -> float:
        """How much wider a normal distribution is than the central share of it."""
        degrees = len(self._axes)
        return share / chi_square_cdf(chi_square_quantile(share, degrees), degrees + 2)

    def _moments(self, sums: DataFrame, widening: float) -> DataFrame:
        return sums.selectExpr(
            "group",
            "start",
            "n",
            *(f"s{i} / n AS m{i}" for i in self._axes),
            *(
                f"{widening}D * (s{i}_{j} - s{i} * s{j} / n) / n AS c{i}_{j}"
                for i, j in self._pairs
            ),
        )

    def _invert(self, moments: DataFrame) -> DataFrame:
        """Add the floors, then sweep out one variable after another (Goodnight, 1979)."""
        floored = {
            f"c{i}_{i}": expr(f"c{i}_{i} + {floor**2}D * (1 + {_SMALL_GROUP} / n)")
            for i, floor in enumerate(self._floors)
        }
        matrix = moments.withColumns(floored | {"log_determinant": lit(0.0)})
        for k in self._axes:
            matrix = matrix.selectExpr(
                "group",
                "start",
                *(f"m{i}" for i in self._axes),
                f"log_determinant + ln(c{k}_{k}) AS log_determinant",
                *(f"{_sweep_expr(i, j, k)} AS c{i}_{j}" for i, j in self._pairs),
            )
        return matrix


def _sweep_expr(i: int, j: int, k: int) -> str:
    def cell(row: int, column: int) -> str:
        return f"c{min(row, column)}_{max(row, column)}"

    if i == j == k:
        return f"-1 / {cell(k, k)}"
    if k in (i, j):
        return f"{cell(i, j)} / {cell(k, k)}"
    return f"{cell(i, j)} - {cell(i, k)} * {cell(k, j)} / {cell(k, k)}"
