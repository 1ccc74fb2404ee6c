"""Month and epoch helpers for timezone-naive timestamps. Results are independent of the session time zone.

Months are ``YYYY-MM`` strings in arguments and results, and first-of-month dates within a query plan.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def month_start(month: str, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months after ``month``."""
    parsed = datetime.strptime(month, "%Y-%m")
    year, month_index = divmod(parsed.year * 12 + parsed.month - 1 + offset, 12)
    return date(year, month_index + 1, 1)


def start_of_day(day: date | str) -> Column:
    """Return the start of a day as a timestamp literal, which allows predicate pushdown."""
    return F.lit(str(day)).cast("timestamp_ntz")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def year_month(timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return F.substring(F.to_date(timestamp).cast("string"), 1, 7).alias("year_month")


def date_keys(timestamp: Column | str) -> Column:
    """Return a struct of the string keys ``year_month`` and ``day`` for a timestamp."""
    return F.struct(
        year_month(timestamp), F.to_date(timestamp).cast("string").alias("day")
    )


def month_range(start: Column, end: Column) -> Column:
    """Return the array of months from ``start`` to ``end`` inclusive, or null if the range is empty."""
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return whole seconds since the Unix epoch, interpreting the timestamp as UTC."""
    days = F.unix_date(F.to_date(timestamp)).cast("long")
    return (
        days * SECONDS_PER_DAY
        + F.hour(timestamp) * 3600
        + F.minute(timestamp) * 60
        + F.second(timestamp)
    )


def epoch_features(timestamp: Column | str) -> Column:
    """Return a struct of epoch ``seconds`` and ``log_time``, which is ``ln(seconds / 1e9)`` (null if seconds <= 0)."""
    seconds = epoch_seconds(timestamp)
    return F.struct(seconds.alias("seconds"), F.log(seconds / 1e9).alias("log_time"))
