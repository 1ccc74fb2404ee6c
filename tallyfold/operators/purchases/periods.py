"""Lookback periods and time filters. Filters compare the raw timestamp to allow predicate pushdown."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.dates import start_of_day, truncate_to_month, month_start


@dataclass(frozen=True)
class Period:
    """A lookback period from ``start`` to ``end`` days (unit ``d``) or months (unit ``m``) before a month begins."""

    unit: str
    start: int
    end: int

    def __post_init__(self) -> None:
        if self.unit not in ("d", "m") or not self.start > self.end >= 0:
            raise ValueError(
                f"A period has the unit 'd' or 'm' and start > end >= 0, unlike {self}."
            )

    def bounds(self, month: str) -> tuple[date, date]:
        """Return the period's start and end dates relative to ``month``. Each bound is at the start of its day."""
        if self.unit == "m":
            return month_start(month, -self.start), month_start(month, -self.end)
        return month_start(month) - timedelta(self.start), month_start(
            month
        ) - timedelta(self.end)


def _periods(unit: str, *spans: tuple[int, int]) -> tuple[Period, ...]:
    return tuple(Period(unit, start, end) for start, end in spans)


# The three sets of lookback periods used to train the spend models.
PERIOD_PRESETS = {
    "recent": _periods("d", (7, 0), (14, 7), (30, 14))
    + _periods("m", (2, 1), (3, 2), (6, 3), (6, 0), (9, 6), (12, 9), (15, 12), (22, 0)),
    "monthly": _periods(
        "m",
        (1, 0),
        (2, 1),
        (3, 2),
        (6, 3),
        (9, 6),
        (12, 9),
        (15, 12),
        (18, 15),
        (22, 0),
    ),
    "bimonthly": _periods(
        "m",
        (2, 0),
        (4, 2),
        (6, 4),
        (8, 6),
        (10, 8),
        (12, 10),
        (15, 12),
        (18, 15),
        (22, 0),
    ),
}


def is_between(start: date | str, end: date | str) -> Column:
    """Return whether ``order_date`` is strictly between 00:00 on ``start`` and 00:00 on ``end``."""
    return (F.col("order_date") > start_of_day(start)) & (
        F.col("order_date") < start_of_day(end)
    )


def is_before(month: str, month_offset: int = 0) -> Column:
    """Return whether ``order_date`` is before the start of ``month`` plus ``month_offset`` months."""
    return F.col("order_date") < start_of_day(month_start(month, month_offset))


def is_in(month: str) -> Column:
    """Return whether ``order_date`` falls in ``month``."""
    return ~is_before(month) & is_before(month, 1)


def filter_period(log: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Filter to lines between 00:00 on ``start`` and 00:00 on ``end``, excluding both bounds."""
    return log.filter(is_between(start, end))


def filter_lookback(log: DataFrame, month: str, period: Period) -> DataFrame:
    """Filter to lines within a lookback period before ``month``, excluding both bounds."""
    return filter_period(log, *period.bounds(month))


def filter_months(
    log: DataFrame,
    after: str | None = None,
    before: str | None = None,
    equal: str | None = None,
) -> DataFrame:
    """Filter lines by month, applying every condition provided. ``after`` and ``before`` are exclusive."""
    if after:
        log = log.filter(~is_before(after, 1))
    if before:
        log = log.filter(is_before(before))
    return log.filter(is_in(equal)) if equal else log


def month_span(
    log: DataFrame, timestamp_col: str = "order_date"
) -> tuple[Column, Column]:
    """Return the log's first and last month as date literals, both null if the log is empty."""
    span = log.agg(
        truncate_to_month(F.min(timestamp_col)).alias("first"),
        truncate_to_month(F.max(timestamp_col)).alias("last"),
    ).first()
    return F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date")
