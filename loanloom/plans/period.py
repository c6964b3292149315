"""Default job dates. No table depends on the system clock, so every run is reproducible."""

import datetime as dt

from loanloom.functions.dates import RUN_HOUR

# The curated tables were migrated on the opening date, and deliveries began the next day.
OPENING_DATE = dt.date(2024, 12, 31)
FIRST_DAY = dt.date(2025, 1, 1)
RUN_DATE = dt.date(2025, 6, 30)


def get_scheduled_run_time(run_date: dt.date) -> dt.datetime:
    """Return the scheduled run time for a business day."""
    return dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time(RUN_HOUR))


def date_range(first_day: dt.date, last_day: dt.date) -> list[dt.date]:
    """Return all dates from `first_day` to `last_day`, inclusive."""
    return [
        first_day + dt.timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]


RUN_TIME = get_scheduled_run_time(RUN_DATE)
