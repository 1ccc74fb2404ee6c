"""Minimum covariance determinant (MCD) estimation for many cohorts of any size (Rousseeuw and Van Driessen, 1999).

The MCD estimate is the mean and covariance of the half of a cohort with the smallest covariance determinant. A
concentration step (C-step) refits on the half closest to the current estimate, which never increases the determinant.
As in FAST-MCD, many initializations are tried on a small sample, and the best is refined to convergence on all rows.

A C-step over all rows is one partial aggregation: moments are summed in narrow distance buckets (``shell``), and a
cohort's nearest buckets form its support. Each covariance is regularized by adding the identity (Boudt et al., 2020),
so a mostly constant feature cannot cause infinite distances. A feature's unit is thus its minimum standard deviation.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.core.groups import repartition_for_compute
from tallyfold.operators.core.joins import lookup
from tallyfold.operators.learning.splits import uniform
from tallyfold.workspace import materialize

log = logging.getLogger(__name__)

SUPPORT_FRACTION = 0.5
# The final reweighted estimate includes every row within this quantile of the chi-squared distribution.
REWEIGHTING_QUANTILE = 0.975
# The sample size follows FAST-MCD.
START_ROWS = 300
N_POINT_STARTS = 10
N_SIMPLEX_STARTS = 30
SHELLS_PER_UNIT = 32
# A cohort has converged when a step reduces its log-determinant by less than this.
TOLERANCE = 1e-3
ESTIMATE_TYPE = "struct<center: array<double>, whitener: array<double>>"
STEP_SCHEMA = f"cohort string, raw {ESTIMATE_TYPE}, estimate {ESTIMATE_TYPE}, log_det double, settled boolean"


def fit_estimates(
    vectors: DataFrame, features: Sequence[str], max_steps: int = 50
) -> DataFrame:
    """Fit a reweighted ``estimate`` per ``cohort`` on materialized rows with finite features and unique ``row_key``."""
    active = materialize(_fit_initial_estimates(vectors, features))
    finished = []
    for _ in range(max_steps):
        updated = materialize(_run_concentration_step(vectors, active, features))
        finished.append(updated.filter("settled"))
        active = updated.filter("NOT settled")
        if active.isEmpty():
            break
    else:
        log.warning(
            "Some covariance estimates had not settled after %d steps.", max_steps
        )
        finished.append(active)
    return reduce(DataFrame.union, finished).select("cohort", "estimate")


def squared_mahalanobis_sql(
    estimate: str,
    features: Sequence[str],
    noise_scales: Mapping[str, str] | None = None,
) -> str:
    """Build SQL for the squared Mahalanobis distance from ``estimate``, dividing offsets by any ``noise_scales``."""
    divisors = {
        feature: f" / {factor}" for feature, factor in (noise_scales or {}).items()
    }
    offsets = [
        f"({name} - {estimate}.center[{i}]){divisors.get(name, '')}"
        for i, name in enumerate(features)
    ]
    components = [
        " + ".join(
            f"{estimate}.whitener[{row * len(features) + k}] * {offsets[k]}"
            for k in range(row + 1)
        )
        for row in range(len(features))
    ]
    return " + ".join(f"pow({component}, 2)" for component in components)


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Compute the chi-squared quantile (inverse CDF) for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _fit_initial_estimates(vectors: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the best of several initializations per cohort, using a hash-based sample of about ``START_ROWS`` rows."""
    factor = _consistency_factor(SUPPORT_FRACTION, len(features))

    def fit_sample(sample: pa.Table) -> pa.Table:
        points = np.column_stack(sample.sort_by("row_key").select(features).columns)
        support_size = math.ceil(SUPPORT_FRACTION * len(points))
        rng = np.random.default_rng(0)

        def run_c_steps(support: np.ndarray) -> tuple[dict, float]:
            prev_log_det = math.inf
            while True:
                raw, log_det = _estimate_from_moments(
                    len(support), support.sum(axis=0), support.T @ support, factor
                )
                if log_det > prev_log_det - TOLERANCE:
                    return raw, log_det
                prev_log_det = log_det if len(support) == support_size else math.inf
                whitened = (points - raw["center"]) @ raw["whitener"].reshape(
                    len(features), -1
                ).T
                support = points[
                    np.argsort((whitened**2).sum(axis=1), kind="stable")[:support_size]
                ]

        # Regularization makes a single point a valid start, and it is far more likely to be outlier-free than several.
        initial_subsets = [
            point[None]
            for point in (
                np.median(points, axis=0),
                *rng.choice(points, N_POINT_STARTS),
            )
        ]
        initial_subsets += list(
            rng.choice(points, (N_SIMPLEX_STARTS, len(features) + 1))
        )
        raw, log_det = min(
            map(run_c_steps, initial_subsets), key=lambda trial: trial[1]
        )
        return _build_step_row(sample, raw, raw, log_det, False)

    vectors_with_count = lookup(
        vectors, materialize(vectors.groupBy("cohort").count()), ["cohort"]
    )
    samples = vectors_with_count.filter(
        uniform(0, "row_key") * F.col("count") < START_ROWS
    )
    return (
        repartition_for_compute(samples, "cohort")
        .groupBy("cohort")
        .applyInArrow(fit_sample, STEP_SCHEMA)
    )


def _run_concentration_step(
    vectors: DataFrame, estimates: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Run one C-step on all rows of the cohorts in ``estimates``."""
    n_features = len(features)
    upper_indices = np.triu_indices(n_features)
    factors = [
        _consistency_factor(fraction, n_features)
        for fraction in (SUPPORT_FRACTION, REWEIGHTING_QUANTILE)
    ]
    # Align the buckets to the reweighting cutoff so that no bucket straddles it.
    cutoff = math.log1p(chi_squared_quantile(REWEIGHTING_QUANTILE, n_features))

    def estimate_from_packed_moments(
        moments: np.ndarray, factor: float
    ) -> tuple[dict, float]:
        products = np.zeros((n_features, n_features))
        products[upper_indices] = products.T[upper_indices] = moments[n_features + 1 :]
        return _estimate_from_moments(
            moments[0], moments[1 : n_features + 1], products, factor
        )

    def update_estimate(buckets: pa.Table) -> pa.Table:
        buckets = buckets.sort_by("shell")
        moments = np.array(buckets["moments"].to_pylist())
        counts = moments[:, 0]
        support_weights = np.clip(
            (math.ceil(SUPPORT_FRACTION * counts.sum()) - (np.cumsum(counts) - counts))
            / counts,
            0,
            1,
        )
        inlier_weights = np.maximum(support_weights, buckets["shell"].to_numpy() <= 0)
        raw, log_det = estimate_from_packed_moments(
            support_weights @ moments, factors[0]
        )
        estimate, _ = estimate_from_packed_moments(inlier_weights @ moments, factors[1])
        return _build_step_row(
            buckets,
            raw,
            estimate,
            log_det,
            abs(buckets["log_det"][0].as_py() - log_det) < TOLERANCE,
        )

    terms = [
        "1D",
        *features,
        *(
            f"{features[row]} * {features[column]}"
            for row, column in zip(*upper_indices)
        ),
    ]
    bucket = F.ceil(
        (F.log1p(F.expr(squared_mahalanobis_sql("raw", features))) - cutoff)
        * SHELLS_PER_UNIT
    ).alias("shell")
    buckets = lookup(
        vectors, estimates.select("cohort", "raw", "log_det"), ["cohort"]
    ).groupBy("cohort", "log_det", bucket)
    moments = buckets.agg(
        F.array(*[F.expr(f"sum({term})") for term in terms]).alias("moments")
    )
    return moments.groupBy("cohort").applyInArrow(update_estimate, STEP_SCHEMA)


def _estimate_from_moments(
    count: float, sums: np.ndarray, products: np.ndarray, factor: float
) -> tuple[dict, float]:
    """Compute an estimate and its log-determinant from raw moments. The whitening matrix is lower triangular."""
    center = sums / count
    cholesky = np.linalg.cholesky(
        factor * (products / count - np.outer(center, center)) + np.eye(len(center))
    )
    return {"center": center, "whitener": np.linalg.inv(cholesky).ravel()}, 2 * float(
        np.log(np.diag(cholesky)).sum()
    )


def _build_step_row(
    rows: pa.Table, raw: dict, estimate: dict, log_det: float, converged: bool
) -> pa.Table:
    values = {
        "raw": [raw],
        "estimate": [estimate],
        "log_det": [log_det],
        "settled": [converged],
    }
    return pa.table({"cohort": rows["cohort"][:1], **values})


def _consistency_factor(fraction: float, dof: int) -> float:
    """Return the factor that scales the covariance of a Gaussian's central ``fraction`` to its full covariance."""
    return fraction / _chi_squared_cdf(chi_squared_quantile(fraction, dof), dof + 2)


def _chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    orders = (dof / 2 + k for k in range(int(value) + 60))
    return math.fsum(
        math.exp(order * math.log(value / 2) - value / 2 - math.lgamma(order + 1))
        for order in orders
    )
