"""Checkpoint how much of each feed a table has processed, so that jobs can load incrementally.

The checkpoint is each feed's row count per business day, committed in the table's metadata
(`notes`). Feeds are append-only, so a changed count means that the day has an unprocessed delivery,
regardless of how late it arrived or of its ingestion timestamp. Counting reads only `batch_date`.

Only withdrawals remove rows, and the corrected delivery often has the same row count. The
checkpoint therefore also records the withdrawals that the table has already processed.
"""

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.dates import is_in_dates
from loanloom.operators.joins import union_all
from loanloom.plans.feeds import Feeds, Source
from loanloom.sources.warehouse import Table


class Backlog(NamedTuple):
    """Each feed's `days` with new rows, and the checkpoint (`notes`) to commit after loading them.

    `anew` is true if the table may contain rows from a withdrawn delivery and needs a full rebuild.
    """

    days: dict[str, list[dt.date]]
    notes: dict
    anew: bool

    def __bool__(self) -> bool:
        return self.anew or any(self.days.values())

    def of(self, feeds: Feeds) -> Feeds:
        """Return all rows for the backlog's days, or for all days if `anew`. Loads must be idempotent."""
        if self.anew:
            return feeds
        return Feeds(
            lambda name: feeds.table(name).where(
                is_in_dates("batch_date", self.days[name])
            )
        )


def get_backlog(
    table: Table,
    feeds: Feeds,
    sources: Sequence[Source],
    deliveries: DataFrame | None = None,
) -> Backlog:
    """Return the backlog of source data that the table's checkpoint does not cover.

    If `deliveries` is given, with a `feed` and a row `count` per delivery, no feed is scanned.
    """
    if deliveries is None:
        batch_dates = union_all(
            feeds.raw(source).select(F.lit(source.feed).alias("feed"), "batch_date")
            for source in sources
        )
        rows_per_day = batch_dates.groupBy("feed", "batch_date").count()
    else:
        rows_per_day = deliveries.groupBy("feed", "batch_date").sum("count")
    checkpoint = table.notes()
    previous_counts = checkpoint.get("rows_taken", {})
    withdrawn = sorted(
        [d.feed, str(d.batch_date), str(d.ingestion_ts)] for d in feeds.withdrawn
    )
    new_withdrawals = (
        delivery
        for delivery in withdrawn
        if delivery not in checkpoint.get("withdrawn", [])
    )
    stale_days = {
        (feed, day)
        for feed, day, _ in new_withdrawals
        if day in previous_counts.get(feed, {})
    }

    current_counts = {source.feed: {} for source in sources}
    changed_days = {source.feed: [] for source in sources}
    for feed, day, count in rows_per_day.collect():
        current_counts[feed][str(day)] = count
        if (
            previous_counts.get(feed, {}).get(str(day)) != count
            or (feed, str(day)) in stale_days
        ):
            changed_days[feed].append(day)
    return Backlog(
        changed_days,
        {"rows_taken": current_counts, "withdrawn": withdrawn},
        bool(stale_days),
    )
