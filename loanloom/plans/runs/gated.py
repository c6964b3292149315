"""Daily runs that load a single day's deliveries unmodified and enforce blocking quality gates."""

import datetime as dt
from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.concurrency import run_concurrently
from loanloom.operators.joins import union_all
from loanloom.plans.feeds import SOURCES, Feeds, Source
from loanloom.plans.period import FIRST_DAY, OPENING_DATE, RUN_DATE
from loanloom.plans.runs.daily import DailyRun, FeedMissing
from loanloom.plans.runs.log import RUN_LEVEL_STAGE, read_run_log
from loanloom.quality.gate import GateBlocked
from loanloom.sources.warehouse import Warehouse


class SingleDayRun(DailyRun):
    """A run that builds all tables from each source's latest delivery for the run date.

    Duplicate and null ids are loaded unchanged so that the quality gates can detect them.
    """

    GATES_RAW_KEYS = False

    def due_sources(self) -> Sequence[Source]:
        """Return all sources, since no data is carried over from earlier days."""
        return SOURCES

    def load(self, source: Source) -> None:
        """Overwrite the source's table with its latest delivery for the run date, unmodified."""
        run_date_feeds = self.feeds.where(F.col("batch_date") == self.run_date)
        self.warehouse.table(source.table).replace(run_date_feeds.newest_file(source))


def daily_run_gated(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_dates: Sequence[dt.date] = (OPENING_DATE, FIRST_DAY, RUN_DATE),
) -> DataFrame:
    """Run each date on its own deliveries with blocking gates, and return each stage's status.

    A missing feed or a failed error-level test skips all later stages. Each date gets a separate
    warehouse in a directory named after the date, whose run log records the failure causes.
    """
    feeds = Feeds.open(spark, data_dir)
    root_warehouse = Warehouse(spark, warehouse_dir)

    def run_for_date(run_date: dt.date) -> DataFrame:
        warehouse = Warehouse(spark, root_warehouse.path(str(run_date)))
        with suppress(FeedMissing, GateBlocked):
            SingleDayRun(warehouse, feeds, run_date).execute()
        return read_run_log(warehouse, run_date)

    log_entries = union_all(
        run_concurrently(spark, [partial(run_for_date, day) for day in run_dates])
    )
    entries_by_stage = log_entries.where(F.col("stage") != RUN_LEVEL_STAGE).groupBy(
        "run_date", "stage"
    )
    return entries_by_stage.agg(F.max_by("status", "attempt").alias("status"))
