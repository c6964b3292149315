"""Load strategies for warehouse tables. A failed load leaves the table unchanged."""

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.dates import timestamp_ntz_literal
from loanloom.operators import merge
from loanloom.operators.deliveries import (
    DELIVERY_KEY,
    get_first_delivery_per_day,
    get_last_delivery_per_day,
    filter_to_deliveries,
)
from loanloom.operators.joins import broadcast_if_small
from loanloom.operators.latest import restore_source_timestamps
from loanloom.sources.scratch import materialize
from loanloom.sources.warehouse import Table

logger = logging.getLogger(__name__)


class LoadReport(NamedTuple):
    """The starting watermark of a load and its counts of newly arrived accepted and late rows."""

    watermark: dt.date | None
    accepted_rows: int
    late_rows: int


class _Progress(NamedTuple):
    """A table's load checkpoint. Its predicates let a scan skip files already processed."""

    watermark: dt.date | None = None
    loaded_until: dt.datetime | None = None

    @classmethod
    def of(cls, table: Table) -> "_Progress":
        """Read the last checkpoint, or derive it from the data if another job has written since."""
        if checkpoint := table.last_notes().get("progress"):
            return cls._parse(checkpoint)
        if (target := table.read_if_exists()) is None:
            return cls()
        counted_until = cls._parse(
            table.notes().get("progress", [None, None])
        ).loaded_until
        return cls(*target.agg(*map(F.max, DELIVERY_KEY)).first()).advanced(
            None, counted_until
        )

    @classmethod
    def _parse(cls, serialized: list[str | None]) -> "_Progress":
        date, timestamp = serialized
        return cls(
            date and dt.date.fromisoformat(date),
            timestamp and dt.datetime.fromisoformat(timestamp),
        )

    def as_note(self) -> list[str | None]:
        """Serialize the checkpoint for the commit metadata."""
        return [value and value.isoformat() for value in self]

    def advanced(
        self, batch_date: dt.date | None, ingestion_ts: dt.datetime | None
    ) -> "_Progress":
        """Return the checkpoint advanced to the given date and timestamp, where they are later."""
        pairs = zip(self, (batch_date, ingestion_ts), strict=True)
        return _Progress(*(max(filter(None, pair), default=None) for pair in pairs))

    def is_recent(self) -> Column:
        """Return a predicate for rows whose `batch_date` is past the watermark."""
        return F.col("batch_date") > self.watermark if self.watermark else F.lit(True)

    def is_unseen(self) -> Column:
        """Return a predicate for rows past the watermark or ingested since the last load."""
        if self.loaded_until is None:
            return self.is_recent()
        return self.is_recent() | (
            F.col("ingestion_ts") > timestamp_ntz_literal(self.loaded_until)
        )


def load_past_watermark(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    deduplicate: Callable[
        [DataFrame, Sequence[str]], DataFrame
    ] = merge.last_load_per_key,
    load_if_empty: bool = True,
    deliveries: DataFrame | None = None,
) -> LoadReport:
    """Incrementally load deliveries past the table's maximum `batch_date`, replacing rows by key.

    The result is the same as loading each delivery in arrival order, but any backlog is processed
    in one pass. `deduplicate` selects which accepted rows to keep. An empty table has no watermark
    and accepts all rows; if `load_if_empty` is false it accepts none, like a SQL comparison with
    a null watermark.

    Existing rows are neither read nor rewritten. The counts and the checkpoint are committed even
    if all new rows are late, so each late row is counted once. Pass the source's `deliveries`,
    each with its row `count`, to skip the scan that counts them.
    """
    exists = table.read_if_exists() is not None
    progress = _Progress.of(table)
    is_empty = exists and progress.watermark is None
    is_recent = progress.is_recent() if load_if_empty or not is_empty else F.lit(False)

    has_counts = deliveries is not None
    unprocessed = (deliveries if has_counts else source).where(progress.is_unseen())
    daily_stats = broadcast_if_small(
        get_first_delivery_per_day(unprocessed, has_counts)
    )
    is_accepted = F.col("in_time") & is_recent
    *counts, max_batch_date, max_ingestion_ts = daily_stats.agg(
        F.sum(F.when(is_accepted, F.col("first_rows"))),
        F.sum("rows"),
        F.max(F.when(is_accepted, F.col("batch_date"))),
        F.max("last_arrival"),
    ).first()
    accepted_rows, total_rows = (count or 0 for count in counts)
    report = LoadReport(progress.watermark, accepted_rows, total_rows - accepted_rows)
    logger.info("%s: accepted %d rows and dropped %d as late", table.name, *report[1:])

    metadata = {
        "accepted_rows": report.accepted_rows,
        "late_rows": report.late_rows,
        "progress": progress.advanced(max_batch_date, max_ingestion_ts).as_note(),
    }
    if report.accepted_rows or not exists:
        updates = deduplicate(
            filter_to_deliveries(
                source.where(is_recent), daily_stats.where(is_accepted)
            ),
            keys,
        )
        table.replace_keys(updates, keys, **metadata)
    elif report.late_rows:
        table.annotate(**metadata)
    return report


def upsert_latest(table: Table, source: DataFrame, keys: Sequence[str]) -> None:
    """Upsert the latest record per key. Idempotent and independent of load order and batching."""
    table.replace(merge.merge_latest(table.read_if_exists(), source, keys))


def load_new_deliveries(table: Table, source: DataFrame, keys: Sequence[str]) -> None:
    """Upsert the latest records delivered since the last load, including late deliveries.

    Earlier deliveries are not read again, and the table is not rewritten if there are no new ones.
    """
    unprocessed = source.where(_Progress.of(table).is_unseen())
    if table.version() == 0 or not unprocessed.isEmpty():
        upsert_latest(table, unprocessed, keys)


def upsert_newer_records(
    table: Table, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the records of a small batch that are newer than the table's, without rewriting files.

    Returns the upserted records, each with its previous version in the `replaced` column.
    """
    updates = materialize(
        merge.get_newer_records(restore_source_timestamps(table.read()), source, keys)
    )
    if not updates.isEmpty():
        table.replace_keys(updates.drop("replaced"), keys)
    return updates


def merge_into(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    check_keys: bool = True,
) -> None:
    """Merge the source's `columns` (all by default) into the table.

    Raises `DuplicateKeyError` if the source has duplicate keys. Set `check_keys` to false to skip
    that validation pass when the source's keys are unique by construction.
    """
    target = table.read_if_exists()
    if check_keys or target is not None:
        source = materialize(source)
    if check_keys:
        merge.require_unique_keys(source, keys)
    columns = columns or [name for name in source.columns if name not in keys]
    table.replace(merge.merge_upsert(target, source, keys, columns))


def insert_new_keys(table: Table, source: DataFrame, keys: Sequence[str]) -> None:
    """Append source rows whose key is not in the table, following SQL NOT IN semantics.

    If the table is empty, every row is inserted. If it contains a null key, none are, which is
    logged and recorded as `null_key` in the commit metadata. Spark's own NOT IN is avoided because
    it always broadcasts.
    """
    target = table.read_if_exists()
    if target is None or target.isEmpty():
        table.replace(source, null_key=False)
    elif merge.has_null_key(target, keys):
        logger.warning("%s holds a null key, so nothing is inserted", table.name)
        table.append(source.limit(0), null_key=True)
    else:
        table.append(merge.get_rows_with_new_keys(target, source, keys), null_key=False)


def load_snapshots(table: Table, source: DataFrame) -> None:
    """Keep the last delivery per business day, overwriting only partitions with a newer one."""
    target = table.read_if_exists()
    to_load = get_last_delivery_per_day(source)
    if target is not None:
        loaded = get_last_delivery_per_day(target)
        to_load = get_last_delivery_per_day(to_load.unionByName(loaded)).subtract(
            loaded
        )
    # Rebalance to write few files per partition while still splitting a large one across tasks.
    table.replace_partitions(
        filter_to_deliveries(source, to_load).hint("rebalance", "batch_date"),
        "batch_date",
    )
