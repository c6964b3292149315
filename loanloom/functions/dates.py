"""Date and time expressions that are independent of the session time zone."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each business day is processed at this hour on the following day.
RUN_HOUR = 12


def to_business_day(timestamp: Column) -> Column:
    """Return the business day processed by the first run after a local timestamp."""
    return (timestamp - F.make_dt_interval(hours=F.lit(RUN_HOUR))).cast("date")


def is_in_dates(column: str, days: Iterable[dt.date | str]) -> Column:
    """Check whether a date is in `days`. Unlike `isin`, this needs only one call into Spark."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return F.expr(f"{column} IN ({date_literals})" if date_literals else "false")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_starts_between(first_day: Column | str, last_day: Column | str) -> Column:
    """Return the start date of each month from that of `first_day` through that of `last_day`."""
    return F.sequence(
        month_start(first_day), month_start(last_day), F.expr("INTERVAL 1 MONTH")
    )


def timestamp_ntz_literal(timestamp: dt.datetime) -> Column:
    """Build a `timestamp_ntz` literal. Plain `F.lit` would apply the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")
