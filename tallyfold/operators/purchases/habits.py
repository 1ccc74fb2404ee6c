"""Purchase habit statistics with no built-in Spark aggregate. All are mergeable, so they scale to any account size."""

import numpy as np
import pandas as pd

from tallyfold.functions.numbers import TOLERANCE
from tallyfold.operators.core.mergeable import MergeableStatistic
from tallyfold.operators.core.statistics import Rule, custom_statistic

# Expected frequencies of the leading digits 1 to 9 under Benford's law.
BENFORD_SHARES = np.log10(1 + 1 / np.arange(1, 10))


def _weekday_counts(times: pd.Series) -> np.ndarray:
    return np.bincount(
        times.to_numpy("datetime64[D]").astype(np.int64) % 7, minlength=7
    )


def _entropy(counts: np.ndarray) -> float | None:
    probabilities = counts[counts > 0] / counts.sum()
    return (
        float(probabilities @ np.log2(1 / probabilities))
        if len(probabilities)
        else None
    )


def _time_of_day_sums(times: pd.Series) -> np.ndarray:
    day_fractions = (
        times.to_numpy() - times.to_numpy("datetime64[D]")
    ) / np.timedelta64(1, "D")
    return np.array([len(day_fractions), np.exp(2j * np.pi * day_fractions).sum()])


def _concentration(sums: np.ndarray) -> float | None:
    if not sums[0]:
        return None
    mean_resultant_length = float(abs(sums[1] / sums[0]))
    return mean_resultant_length if mean_resultant_length > TOLERANCE else 0.0


def _first_digit_counts(amounts: pd.Series) -> np.ndarray:
    cents = np.rint(np.abs(amounts.to_numpy(float)) * 100)
    cents = cents[cents > 0]
    return np.bincount(
        (cents // 10 ** np.floor(np.log10(cents))).astype(np.int64), minlength=10
    )[1:]


def _benford_distance(counts: np.ndarray) -> float | None:
    return (
        float(np.abs(counts / counts.sum() - BENFORD_SHARES).sum() / 2)
        if counts.any()
        else None
    )


# Shannon entropy in bits: 0 if all lines fall on one day of the week, 2.81 if they are uniformly distributed.
weekday_entropy = MergeableStatistic(_weekday_counts, np.add, _entropy)
# Mean resultant length of the times of day on a 24-hour circle: 1 if they are all identical.
clock_concentration = MergeableStatistic(_time_of_day_sums, np.add, _concentration)
# Total variation distance between the leading-digit distribution of non-zero amounts and Benford's law.
benford_distance = MergeableStatistic(_first_digit_counts, np.add, _benford_distance)

HABIT_RULE: Rule = {
    "order_date": [
        custom_statistic("weekday_entropy", weekday_entropy),
        custom_statistic("clock_concentration", clock_concentration),
    ],
    "total": ["count", custom_statistic("benford_distance", benford_distance)],
}
