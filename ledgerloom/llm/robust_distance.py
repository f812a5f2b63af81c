"""Mahalanobis distances from minimum covariance determinant (MCD) estimates, in pure Spark SQL.

See Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator"
(1999). A concentration step (C-step) selects the fraction of a cohort's points closest to the
current estimate and refits the mean and covariance on them, until the determinant converges.

Each step is a single pass: moments are pre-aggregated into narrow distance bins before the shuffle,
and whole bins are selected by ascending distance. No cohort is ever sorted or held by one task.

The estimates are regularized in two ways. Each feature has a minimum standard deviation, whose
square is added to its variance, so that a near-constant feature does not make every small deviation
an outlier. Each cohort also gets ``PRIOR_POINTS`` pseudo-observations that follow the global
estimate, which shrinks the estimates of small cohorts towards that of the whole table.
"""

import math
from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, median

from ledgerloom.operators.salting import join_salted, collect_salts
from ledgerloom.sources.parquet import materialize

SUPPORT_FRACTION = 0.75

# The first step uses only the closest half, to exclude outliers near the rough initial estimate.
INITIAL_SUPPORT_FRACTION = 0.5

PRIOR_POINTS = 40
MAX_STEPS = 12

# The fit has converged once no cohort's log-determinant changes by more than this.
TOLERANCE = 0.02

_BINS_PER_LOG_UNIT = 32


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    powers = (shape + k for k in range(200 + int(value)))
    return sum(
        math.exp(p * math.log(half_value) - half_value - math.lgamma(p + 1))
        for p in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def with_robust_distance(df: DataFrame, min_stddevs: Mapping[str, float]) -> DataFrame:
    """Add ``squared_distance``, each row's squared robust Mahalanobis distance in its ``cohort``.

    ``df`` is scanned several times. It must have a non-null ``cohort``, a ``salt``, a ``content``
    hash and the feature columns named in ``min_stddevs``. Rows with a null feature are excluded
    from the fit and get a null distance. Rows are deduplicated within each cohort before fitting,
    so that duplicates cannot bias the estimate.
    """
    space = _FeatureSpaceSql(min_stddevs)
    points = df.dropna(subset=space.features).groupBy(
        "cohort", "content", *space.features
    )
    # Materialize the global cohort key, as Spark would use a nested loop join for a literal key.
    points = points.agg(F.min("salt").alias("salt"), lit(0).alias("all_rows"))
    points = materialize(points.drop("content"))
    # Rounding bounds the number of distinct values that an exact median has to count.
    medians = points.agg(*(median(F.round(name, 2)) for name in space.features)).first()
    if medians[0] is None:
        return df.withColumn("squared_distance", lit(None).cast("double"))

    pooled = points.withColumn("cohort", col("all_rows"))
    prior = space.fit(
        pooled, _salts_by_cohort(pooled), space.moments_of(medians), prior_points=0
    )
    prior = prior.select(*space.moments).first().asDict()
    estimates = space.fit(points, _salts_by_cohort(df), prior, PRIOR_POINTS)
    joined = join_salted(df, estimates, ["cohort"])
    return joined.select(*df.columns, expr(space.distance).alias("squared_distance"))


def _salts_by_cohort(df: DataFrame) -> DataFrame:
    return df.groupBy("cohort").agg(collect_salts())


class _FeatureSpaceSql:
    """SQL expressions for fitting MCD estimates over a list of features.

    An estimate is a row of means ``m_i``, second moments ``m_i_j``, the upper triangle ``p_i_j`` of
    the precision (inverse covariance) matrix, and ``log_det``.
    """

    def __init__(self, min_stddevs: Mapping[str, float]):
        self.features = list(min_stddevs)
        self._spreads = list(min_stddevs.values())
        self._axes = range(len(self.features))
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        x = self.features
        self.moments = {f"m_{i}": x[i] for i in self._axes}
        self.moments |= {f"m_{i}_{j}": f"{x[i]} * {x[j]}" for i, j in self._pairs}
        self.distance = " + ".join(
            f"{1 if i == j else 2} * p_{i}_{j} * ({x[i]} - m_{i}) * ({x[j]} - m_{j})"
            for i, j in self._pairs
        )
        # Consistency correction: a truncated normal underestimates the covariance by this factor.
        cutoff = chi_square_quantile(SUPPORT_FRACTION, len(x))
        self._consistency = SUPPORT_FRACTION / chi_square_cdf(cutoff, len(x) + 2)

    def moments_of(self, point: tuple[float, ...]) -> dict[str, float]:
        return dict(
            zip(self.moments, [*point, *(point[i] * point[j] for i, j in self._pairs)])
        )

    def fit(
        self,
        points: DataFrame,
        cohorts: DataFrame,
        prior: dict[str, float],
        prior_points: int,
    ) -> DataFrame:
        """Fit one estimate per cohort with C-steps, starting from the ``prior`` moments."""
        initial = cohorts.withColumns(
            {name: lit(value) for name, value in prior.items()}
        )
        estimates = materialize(self._inverted(initial))
        smoothed = [
            f"(coalesce({name}, 0) + {prior_points * value}D) / (coalesce(n, 0) + {prior_points})"
            f" AS {name}"
            for name, value in prior.items()
        ]
        for support in [INITIAL_SUPPORT_FRACTION] + [SUPPORT_FRACTION] * MAX_STEPS:
            previous = estimates.select(
                "cohort", "salts", col("log_det").alias("before")
            )
            sums = self._inner_sums(points, estimates, support, prior_points)
            moments = previous.join(sums, "cohort", "left").selectExpr(
                *previous.columns, *smoothed
            )
            estimates = materialize(self._inverted(moments))
            max_change = estimates.agg(expr("max(abs(log_det - before))"))
            if support == SUPPORT_FRACTION and max_change.first()[0] <= TOLERANCE:
                break
        return estimates

    def _inner_sums(
        self, points: DataFrame, estimates: DataFrame, support: float, prior_points: int
    ) -> DataFrame:
        """Count and sum the moments of the closest points; pseudo-observations fill the support first."""
        bin_id = expr(
            f"floor({_BINS_PER_LOG_UNIT} * ln(greatest({self.distance}, 1e-3)))"
        )
        bins = join_salted(points, estimates, ["cohort"]).groupBy(
            "cohort", bin_id.alias("ring")
        )
        sums = (expr(f"sum({term}) AS {name}") for name, term in self.moments.items())
        bins = bins.agg(count("*").alias("n"), *sums)
        in_support = expr(
            f"{prior_points} + sum(n) OVER (PARTITION BY cohort ORDER BY ring) - n"
            f" < {support} * ({prior_points} + sum(n) OVER (PARTITION BY cohort))"
        )
        grouped = (
            bins.withColumn("inside", in_support).filter("inside").groupBy("cohort")
        )
        return grouped.agg(
            *(expr(f"sum({name}) AS {name}") for name in ["n", *self.moments])
        )

    def _inverted(self, moments: DataFrame) -> DataFrame:
        """Add the precision matrix and the covariance's ``log_det``, using the sweep operator."""

        def cell(i: int, j: int) -> str:
            return f"p_{min(i, j)}_{max(i, j)}"

        def sweep_expr(i: int, j: int, k: int) -> str:
            if k not in (i, j):
                return f"{cell(i, j)} - {cell(i, k)} * {cell(k, j)} / {cell(k, k)}"
            return f"{-1 if i == j else cell(i, j)} / {cell(k, k)}"

        covariance = [
            f"{self._consistency}D * (m_{i}_{j} - m_{i} * m_{j})"
            f" + {self._spreads[i] ** 2 if i == j else 0}D AS {cell(i, j)}"
            for i, j in self._pairs
        ]
        input_cols = moments.columns
        matrix = moments.selectExpr(*input_cols, *covariance, "0D AS log_det")
        for k in self._axes:
            cells = [f"{sweep_expr(i, j, k)} AS {cell(i, j)}" for i, j in self._pairs]
            matrix = matrix.selectExpr(
                *input_cols, *cells, f"log_det + ln({cell(k, k)}) AS log_det"
            )
        negated = [f"-{cell(i, j)} AS {cell(i, j)}" for i, j in self._pairs]
        return matrix.selectExpr(*input_cols, *negated, "log_det")
