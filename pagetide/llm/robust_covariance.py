"""Minimum covariance determinant (MCD) estimation for any number of cohorts of any size.

Implements FAST-MCD (Rousseeuw and Van Driessen, 1999). A concentration step (C-step) recomputes the mean and covariance
from the fraction of a cohort closest to the current estimate, which lowers the determinant. Several initializations
are tried on a bounded sample of each cohort. The best is refined with C-steps on all rows until the determinant
converges, and finally reweighted using all inliers.

Each full-data step is a single aggregation. Rows are pre-aggregated by cohort and shell (a narrow distance bin) before
the shuffle, so each cohort is reduced to a bounded number of shells regardless of its row count.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.frames import map_batches, iter_rows, store
from pagetide.llm.words import run_start_mask
from pagetide.operators.joins import skew_join
from pagetide.operators.ordering import top_per_group

_ESTIMATE_SCHEMA = "cohort STRING, centre ARRAY<DOUBLE>, whitening ARRAY<DOUBLE>, log_det DOUBLE, gain DOUBLE"
_SHELL_SCHEMA = "cohort STRING, shell LONG, log_det DOUBLE, sums ARRAY<DOUBLE>"
_INIT_SAMPLE_ROWS = 500
_NUM_STARTS = 8
_INIT_STEPS = 6
_MAX_STEPS = 20
_CONVERGENCE_TOLERANCE = 0.02
_REWEIGHTING_LEVEL = 0.975
_SHELLS_PER_LOG_UNIT = 16
_SHELLS_IN_MEMORY = 20_000


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom at ``value``."""
    half, is_odd = value / 2, dof % 2
    terms = (
        half ** (index + is_odd / 2) / math.gamma(index + is_odd / 2 + 1)
        for index in range(dof // 2)
    )
    return (math.erf(math.sqrt(half)) if is_odd else 1.0) - math.exp(-half) * sum(terms)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 200.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class MinimumCovarianceDeterminant:
    """MCD estimator for vectors of length ``dimensions``, assuming an inlier fraction of at least ``support``.

    ``min_spread`` is a standard deviation added in every direction as regularization. It keeps the covariance
    invertible when most rows are identical, as with duplicates. Cohorts with fewer than ``min_rows`` rows are skipped.
    """

    dimensions: int
    support: float = 0.6
    min_spread: float = 0.05
    min_rows: int = 50

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.support < 1
            and self.min_spread > 0
            and self.dimensions < self.min_rows <= _INIT_SAMPLE_ROWS
        ):
            raise ValueError(
                f"Need 0.5 <= support < 1, min_spread > 0 and dimensions < min_rows <= {_INIT_SAMPLE_ROWS}."
            )

    def fit(self, vectors_df: DataFrame) -> DataFrame:
        """Fit on ``(cohort, vector, draw)`` rows and materialize each cohort's ``centre`` and ``whitening``.

        ``draw`` is a row hash. ``vectors_df`` is scanned once per step, so it should be read directly from files.
        """
        sample_df = top_per_group(
            vectors_df, ["cohort"], ["draw"], _INIT_SAMPLE_ROWS, "rank"
        )
        estimates_df = _estimate_per_cohort(
            sample_df.select("cohort", "rank", "vector"), self._best_start
        )
        for _ in range(_MAX_STEPS):
            estimates_df = _estimate_per_cohort(
                self._shells(vectors_df, estimates_df), self._concentrate
            )
            if estimates_df.where(F.col("gain") > _CONVERGENCE_TOLERANCE).isEmpty():
                break
        inlier_threshold = chi_square_quantile(_REWEIGHTING_LEVEL, self.dimensions)
        reweighted_df = _estimate_per_cohort(
            self._shells(vectors_df, estimates_df, inlier_threshold), self._reweight
        )
        return reweighted_df.select("cohort", "centre", "whitening")

    def squared_distance(
        self, vector_col: str, centre_col: str, whitening_col: str
    ) -> Column:
        """Return the squared Mahalanobis distance, given the names of the three array columns.

        Uses higher-order functions because the unrolled expression would be too large for the JVM to compile.
        """

        def add_squared_coordinate(total: Column, row_length: Column) -> Column:
            weights = F.slice(
                whitening_col,
                F.shiftright(row_length * (row_length - 1), 1) + 1,
                row_length,
            )
            terms = F.transform(
                weights,
                lambda weight, i: weight
                * (F.col(vector_col)[i] - F.col(centre_col)[i]),
            )
            return (
                total
                + F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term) ** 2
            )

        return F.aggregate(
            F.lit(list(range(1, self.dimensions + 1))),
            F.lit(0.0),
            add_squared_coordinate,
        )

    def _shells(
        self,
        vectors_df: DataFrame,
        estimates_df: DataFrame,
        max_sq_distance: float = math.inf,
    ) -> DataFrame:
        """Sum the pairwise products of the entries of ``(1, *vector)`` by cohort and shell."""
        joined_df = skew_join(
            vectors_df, estimates_df, ["cohort"], spread_by="draw"
        ).drop("draw", "gain")
        partial_sums_df = map_batches(
            joined_df, partial(self._sum_by_shell, max_sq_distance), _SHELL_SCHEMA
        )
        sum_exprs = ", ".join(
            f"sum(sums[{index}])" for index in range(math.comb(self.dimensions + 2, 2))
        )
        return partial_sums_df.groupBy("cohort", "shell", "log_det").agg(
            F.expr(f"array({sum_exprs})").alias("sums")
        )

    def _sum_by_shell(
        self, max_sq_distance: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list]:
        """Pre-aggregate one partition for ``_shells``, flushing whenever the buffer reaches ``_SHELLS_IN_MEMORY``."""
        totals = defaultdict(float)
        for batch in batches:
            for key, sums in self._shells_of_batch(batch, max_sq_distance):
                totals[key] += sums
            if len(totals) >= _SHELLS_IN_MEMORY:
                yield [*zip(*totals), list(totals.values())]
                totals.clear()
        yield [*zip(*totals), list(totals.values())]

    def _shells_of_batch(
        self, batch: pa.RecordBatch, max_sq_distance: float
    ) -> Iterator[tuple[tuple, np.ndarray]]:
        vectors, centres, whitening = (
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in ("vector", "centre", "whitening")
        )
        _, columns = np.tril_indices(self.dimensions)
        whitened = np.add.reduceat(
            whitening * (vectors - centres)[:, columns],
            np.flatnonzero(columns == 0),
            axis=1,
        )
        sq_distances = np.square(whitened).sum(axis=1)
        shells = (np.log1p(sq_distances) * _SHELLS_PER_LOG_UNIT).astype(np.int64)

        group_keys = (
            shells * len(batch) + batch["cohort"].dictionary_encode().indices.to_numpy()
        )
        order = np.argsort(group_keys, kind="stable")
        inliers = order[sq_distances[order] <= max_sq_distance]
        group_starts = np.flatnonzero(run_start_mask(group_keys[inliers]))
        augmented = np.column_stack([np.ones(len(inliers)), vectors[inliers]])
        left, right = np.tril_indices(self.dimensions + 1)
        cohorts, log_dets = (
            batch.select(["cohort", "log_det"])
            .take(inliers[group_starts])
            .to_pydict()
            .values()
        )
        sums = np.add.reduceat(augmented[:, left] * augmented[:, right], group_starts)
        return zip(zip(cohorts, shells[inliers[group_starts]].tolist(), log_dets), sums)

    def _best_start(self, rows: list[tuple]) -> tuple | None:
        vectors = np.array([vector for _, vector in rows])
        if len(vectors) < self.min_rows:
            return None
        augmented = np.column_stack([np.ones(len(vectors)), vectors])
        support_size = math.ceil(self.support * len(vectors))
        rng = np.random.default_rng(0)
        initial_subsets = [
            np.argsort(np.abs(vectors - np.median(vectors, axis=0)).sum(axis=1))[
                :support_size
            ]
        ]
        initial_subsets += [
            rng.choice(len(vectors), self.dimensions + 1, replace=False)
            for _ in range(_NUM_STARTS - 1)
        ]
        correction = self._consistency(self.support)
        candidates = []
        for subset in initial_subsets:
            for _ in range(_INIT_STEPS):
                centre, whitening, log_det = self._solve(
                    augmented[subset].T @ augmented[subset], correction
                )
                subset = np.argsort(
                    np.square((vectors - centre) @ whitening.T).sum(axis=1)
                )[:support_size]
            candidates.append((centre, whitening, log_det, math.inf))
        return min(candidates, key=itemgetter(2))

    def _concentrate(self, shells: list[tuple]) -> tuple:
        """Run a C-step on the nearest shells, giving the last a fractional weight to match the support exactly."""
        sums = np.array([shell_sums for _, _, shell_sums in shells])
        counts = sums[:, 0]
        weights = np.clip(
            (self.support * counts.sum() - np.cumsum(counts)) / counts + 1, 0, 1
        )
        centre, whitening, log_det = self._solve(
            self._unfold(weights @ sums), self._consistency(self.support)
        )
        return centre, whitening, log_det, abs(shells[0][1] - log_det)

    def _reweight(self, shells: list[tuple]) -> tuple:
        sums = np.sum([shell_sums for _, _, shell_sums in shells], axis=0)
        return (
            *self._solve(self._unfold(sums), self._consistency(_REWEIGHTING_LEVEL)),
            0.0,
        )

    def _unfold(self, lower_triangle: np.ndarray) -> np.ndarray:
        moments = np.zeros((self.dimensions + 1, self.dimensions + 1))
        moments[np.tril_indices(len(moments))] = lower_triangle
        return moments + np.tril(moments, -1).T

    def _solve(
        self, moments: np.ndarray, correction: float
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the centre, the inverse Cholesky factor of the covariance, and the covariance's log determinant."""
        centre = moments[0, 1:] / moments[0, 0]
        scatter = moments[1:, 1:] / moments[0, 0] - np.outer(centre, centre)
        factor = np.linalg.cholesky(
            correction * scatter + self.min_spread**2 * np.eye(self.dimensions)
        )
        return centre, np.linalg.inv(factor), 2 * float(np.log(factor.diagonal()).sum())

    def _consistency(self, fraction: float) -> float:
        """Return the consistency correction for a covariance estimated from the central ``fraction`` of normal data."""
        return fraction / chi_square_cdf(
            chi_square_quantile(fraction, self.dimensions), self.dimensions + 2
        )


def _estimate_per_cohort(
    df: DataFrame, estimate_fn: Callable[[list[tuple]], tuple | None]
) -> DataFrame:
    """Apply ``estimate_fn`` to each cohort's bounded set of rows, sorted by the second column, and store the result."""

    def estimate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for cohort, rows in groupby(iter_rows(batches), key=itemgetter(0)):
            if estimate := estimate_fn([row[1:] for row in rows]):
                centre, whitening, log_det, gain = estimate
                yield [cohort], [centre], [whitening[np.tril_indices(len(centre))]], [
                    log_det
                ], [gain]

    partitioned_df = df.repartition("cohort").sortWithinPartitions(*df.columns[:2])
    return store(
        map_batches(partitioned_df, estimate_partition, _ESTIMATE_SCHEMA), "estimates"
    )
