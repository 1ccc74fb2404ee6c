"""Per-customer spend time series and trend forecasts."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.batches import to_matrix
from tallyfold.functions.dates import month_start
from tallyfold.functions.numbers import TOLERANCE, amount_to_double, snap_to_zero
from tallyfold.operators.core.groups import repartition_for_compute
from tallyfold.operators.purchases.periods import is_before
from tallyfold.operators.purchases.sales import customer_lines

# Restrict changepoints to this leading fraction of a series so the final slope is estimated from several points.
CHANGEPOINT_RANGE = 0.8
MAX_SWEEPS = 20_000
CHANGEPOINT_TOLERANCE = 1e-5
MIN_NOISE_VARIANCE = 1e-4


def resample_spend(
    log: DataFrame,
    month: str,
    bucket_days: int = 7,
    n: int = 10,
    half_open: bool = False,
) -> DataFrame:
    """Resample spend into ``n`` buckets of ``bucket_days`` days, counting back from the start of ``month``.

    Covers every customer seen by the end of ``month``. ``ds`` is a bucket's upper bound and ``y`` its total, or 0 if
    it is empty. Both boundary days are excluded by default; ``half_open`` includes the lower one.
    """
    origin = F.lit(month_start(month))
    age_days = F.datediff(origin, F.to_date("order_date"))
    bucket = F.floor((age_days - 1) / bucket_days)
    if not half_open:
        bucket = F.when(age_days != (bucket + 1) * bucket_days, bucket)
    lines = customer_lines(log).filter(is_before(month, 1))
    bucket_totals = lines.groupBy(
        "customer_id", F.when(bucket.between(0, n - 1), bucket).alias("bucket")
    )
    bucket_totals = bucket_totals.agg(F.sum("total").alias("total"))
    points = F.array(
        *[
            amount_to_double(F.max(F.when(F.col("bucket") == index, F.col("total"))))
            for index in range(n)
        ]
    )
    series = bucket_totals.groupBy("customer_id").agg(points.alias("points"))
    return series.select(
        "customer_id", F.posexplode("points").alias("bucket", "y")
    ).select(
        "customer_id",
        F.date_sub(origin, F.col("bucket") * bucket_days).alias("ds"),
        "y",
    )


def forecast_spend(series: DataFrame, horizon: int = 30) -> DataFrame:
    """Fit a least-squares line to each customer's series.

    ``slope`` is the change per day, and ``forecast`` sums the predictions for the ``horizon`` days after the series.
    """
    day = F.unix_date("ds").cast("double")
    slope = F.coalesce(F.regr_slope("y", day), F.lit(0.0))
    days_to_horizon_midpoint = F.max(day) - F.avg(day) + (horizon + 1) / 2
    forecast = horizon * (F.avg("y") + snap_to_zero(slope) * days_to_horizon_midpoint)
    return series.groupBy("customer_id").agg(
        snap_to_zero(slope).alias("slope"), snap_to_zero(forecast).alias("forecast")
    )


def forecast_with_changepoints(
    series: DataFrame, horizon: int = 30, flexibility: float = 0.5
) -> DataFrame:
    """Like ``forecast_spend``, but fit a piecewise linear trend per customer and extrapolate its last segment.

    Slope changes have a Laplace prior of scale ``flexibility`` (Taylor and Letham, 2018), so the slope changes only
    where the signal clearly exceeds the customer's noise; ``n_changepoints`` counts these changes. All series must
    have the same dates, as in the output of ``resample_spend``.
    """

    @F.arrow_udf("struct<slope: double, forecast: double, n_changepoints: int>")
    def fit(days: pa.Array, values: pa.Array) -> pa.Array:
        fitted = fit_piecewise_trends(
            to_matrix(days)[0], to_matrix(values), horizon, flexibility
        )
        return pa.StructArray.from_arrays(
            fitted, ["slope", "forecast", "n_changepoints"]
        )

    points = F.sort_array(F.collect_list(F.struct(F.unix_date("ds").alias("day"), "y")))
    customer_series = (
        repartition_for_compute(series, "customer_id")
        .groupBy("customer_id")
        .agg(points.alias("points"))
    )
    return customer_series.select(
        "customer_id", fit("points.day", "points.y").alias("fit")
    ).select("customer_id", "fit.*")


def fit_piecewise_trends(
    days: np.ndarray, values: np.ndarray, horizon: int, flexibility: float
) -> list[np.ndarray]:
    """Return the final slope, forecast and changepoint count for each row of ``values``.

    Time and values are scaled to a magnitude of at most 1. Slope changes are fitted to the residuals of a linear fit,
    then the base line is refitted with their contribution removed.
    """
    span = max(float(days[-1] - days[0]), 1.0)
    time = (days - days[0]) / span
    scale = np.maximum(np.abs(values).max(axis=1), TOLERANCE)
    scaled = values / scale[:, None]
    knots = time[1 : int(len(time) * CHANGEPOINT_RANGE)]
    linear_basis = np.column_stack([np.ones_like(time), time])
    hinges = np.maximum(time[:, None] - knots, 0)
    linear_pinv = np.linalg.pinv(linear_basis)
    detrended_hinges = hinges - linear_basis @ linear_pinv @ hinges
    slope_changes = _fit_slope_changes(
        scaled - scaled @ linear_pinv.T @ linear_basis.T, detrended_hinges, flexibility
    )

    intercept, first_slope = linear_pinv @ (scaled - slope_changes @ hinges.T).T
    horizon_midpoint = time[-1] + (horizon + 1) / 2 / span
    level = (
        intercept
        + first_slope * horizon_midpoint
        + slope_changes @ (horizon_midpoint - knots)
    )
    last_slope = first_slope + slope_changes.sum(axis=1)
    return [
        last_slope * scale / span,
        horizon * level * scale,
        (slope_changes != 0).sum(axis=1, dtype=np.int32),
    ]


def _fit_slope_changes(
    residual: np.ndarray, design_matrix: np.ndarray, flexibility: float
) -> np.ndarray:
    """Solve a lasso problem per row, using the row's noise variance divided by ``flexibility`` as the penalty.

    Coordinate descent alternately updates the slope changes and the variance, vectorized across rows. Converged rows
    are excluded from later iterations.
    """
    slope_changes = np.zeros((len(residual), design_matrix.shape[1]))
    active_rows = np.arange(len(residual))
    for _ in range(MAX_SWEEPS):
        coefs = slope_changes[active_rows]
        penalty = (
            np.maximum((residual**2).mean(axis=1), MIN_NOISE_VARIANCE) / flexibility
        )
        for index, feature in enumerate(design_matrix.T):
            correlation = residual @ feature + coefs[:, index] * (feature @ feature)
            new_coef = (
                np.sign(correlation)
                * np.maximum(np.abs(correlation) - penalty, 0)
                / (feature @ feature)
            )
            residual = residual - np.outer(new_coef - coefs[:, index], feature)
            coefs[:, index] = new_coef
        not_converged = (
            np.abs(coefs - slope_changes[active_rows]) > CHANGEPOINT_TOLERANCE
        ).any(axis=1)
        slope_changes[active_rows] = coefs
        active_rows = active_rows[not_converged]
        residual = residual[not_converged]
        if not len(active_rows):
            return slope_changes
    logging.getLogger(__name__).warning(
        "%d trends had not settled after %d sweeps.", len(active_rows), MAX_SWEEPS
    )
    return slope_changes
