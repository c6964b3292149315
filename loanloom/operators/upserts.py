"""Merge-on-read upserts, whose cost scales with the batch size rather than the table size.

A stream that rewrote a large table for every micro-batch would never catch up. Instead, batches
are appended, readers merge the appended rows into one per key, and the table is compacted
periodically.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.sources.warehouse import Table

MAX_APPENDED_BATCHES = 20


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which `fold` reduces each key's rows to a single row.

    `fold` must be commutative, associative and idempotent, like taking the latest record. This
    makes it safe to replay a batch after a failure.
    """

    table: Table
    fold: Callable[[DataFrame], DataFrame]

    def upsert(self, rows: DataFrame, overwrite: bool = False) -> None:
        """Write a batch with `append`, then compact the table if needed."""
        self.append(rows, overwrite)
        self.compact_if_due()

    def append(self, rows: DataFrame, overwrite: bool = False) -> None:
        """Append a batch without touching existing rows, or replace them if `overwrite` is set."""
        write = self.table.replace if overwrite else self.table.append
        write(self.fold(rows))

    def compact_if_due(self) -> None:
        """Compact the table once it has more than `MAX_APPENDED_BATCHES` batches."""
        if len(self.table.folders()) > MAX_APPENDED_BATCHES:
            self.compact()

    def compact(self) -> None:
        """Drop superseded rows so that reads no longer need to merge them."""
        if len(self.table.folders()) > 1:
            self.table.replace(self.read())

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return one row per key. `key_filter` runs first and must keep or drop entire keys."""
        is_compacted = len(self.table.folders()) == 1
        rows = key_filter(self.table.read())
        return rows if is_compacted else self.fold(rows)
