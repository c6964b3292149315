"""Ingest dropped CSV files into the raw feeds that all other jobs read.

Feeds are append-only, with one partition per delivery. A ledger records every drop (one version of
a file) seen so far, along with its status:

- `landed`: the first version of a file for its business day
- `changed`: a later version for that day, landed as a separate delivery
- `unchanged`: a duplicate of the previous version, which is not landed again
- `unplaced`: the feed or business day cannot be determined from the path

Deliveries are staged, committed to the ledger and then moved into the feed, each step atomically.
Every run completes pending moves first, so a failure never loses or duplicates a row.
"""

import datetime as dt
import posixpath
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.concurrency import run_concurrently
from loanloom.functions.dates import timestamp_ntz_literal
from loanloom.operators.deliveries import DELIVERY_KEY
from loanloom.operators.joins import lookup, union_all
from loanloom.plans.feeds import SOURCES, Source
from loanloom.plans.period import RUN_TIME
from loanloom.sources import files
from loanloom.sources.csv_lines import OK, data_lines, parse_lines
from loanloom.sources.drops import (
    DROP_KEY,
    UNPLACED,
    list_drops,
    parse_drop_path,
    read_drops,
)
from loanloom.sources.raw import read_table, table_path
from loanloom.sources.scratch import new_output_folder, materialize
from loanloom.sources.warehouse import Table, Warehouse

LEDGER = "landing/ledger"

_ACCEPTED_STATUSES = ("landed", "changed")
_TIMESTAMP_STEP = dt.timedelta(microseconds=1)


def rejects_table(source: Source) -> str:
    """Return the name of the table that holds a source's malformed lines."""
    return f"{source.feed}_rejects"


def _with_drop_key(df: DataFrame) -> DataFrame:
    """Add the `drop` struct as a null-safe join key, since unplaced files have null key fields."""
    return df.withColumn("drop", F.struct(*DROP_KEY))


def _complete_pending_moves(ledger: Table, feed_dir: str) -> None:
    """Move any deliveries still staged by the last run into their tables, oldest first."""
    if staging_name := ledger.notes().get("draft"):
        staging_dir = posixpath.join(ledger.folder, staging_name)
        for path in files.glob_paths(
            ledger.spark, posixpath.join(staging_dir, "*/*=*/*=*")
        ):
            table, *partition_dirs = path.parts[-3:]
            target = posixpath.join(table_path(feed_dir, table), *partition_dirs)
            files.move(
                ledger.spark,
                posixpath.join(staging_dir, table, *partition_dirs),
                target,
            )


def _classify_drops(new_drops: DataFrame, lines: DataFrame, ledger: Table) -> DataFrame:
    """Return each new `drop` with its content hash (`digest`) and its `status`."""
    digest = F.sum(F.xxhash64("line_no", "line_text").cast("decimal(20, 0)")).alias(
        "digest"
    )
    drops = new_drops.select("drop").join(
        lines.groupBy("drop").agg(digest), "drop", "left"
    )
    drops = drops.withColumn("is_new", F.lit(True))
    if ledger.version():
        drops = drops.unionByName(
            ledger.read().select("drop", "digest"), allowMissingColumns=True
        )

    file_window = Window.partitionBy("drop.feed", "drop.file_name", "drop.batch_date")
    previous_digest = F.lag("digest").over(
        file_window.orderBy("is_new", "drop.dropped_ts")
    )
    is_known_feed = F.col("drop.feed").isin([source.csv_folder for source in SOURCES])
    status = (
        F.when(~is_known_feed.eqNullSafe(True), UNPLACED)
        .when(previous_digest.isNull(), "landed")
        .when(previous_digest == F.col("digest"), "unchanged")
        .otherwise("changed")
    )
    return drops.withColumn("status", status).where("is_new").drop("is_new")


def _stage_deliveries(records: DataFrame, source: Source, draft_dir: str) -> DataFrame:
    """Parse a source's lines, stage the valid and rejected rows, and return each row's status."""
    source_records = records.where(F.col("feed") == source.csv_folder)
    parsed = materialize(parse_lines(source_records, source.fields))
    lineage_cols = ["file_name", "line_no", "record_id", *DELIVERY_KEY]
    is_ok = F.col("status") == OK
    outputs = {
        source.feed: parsed.where(is_ok).select(*lineage_cols, *source.fields.names),
        rejects_table(source): parsed.where(~is_ok).select(
            *lineage_cols, "status", "raw_line"
        ),
    }
    for name, df in outputs.items():
        df.write.parquet(
            posixpath.join(draft_dir, name), partitionBy=list(DELIVERY_KEY)
        )
    return parsed.select("drop", "record_id", is_ok.alias("is_ok"))


def land_drops(
    drops: DataFrame,
    read_lines: Callable[[DataFrame], DataFrame],
    feed_dir: str | None,
    landed_at: dt.datetime | None,
) -> DataFrame:
    """Land the drops that are not yet in the ledger, and return the full ledger.

    `read_lines` is called for the new drops only. Without `landed_at`, a delivery's ingestion
    timestamp is its drop time. With it, the drops for one day form a single delivery, and the days
    are timestamped one microsecond apart from `landed_at` on, always after earlier deliveries.
    """
    spark = drops.sparkSession
    feed_dir = feed_dir or new_output_folder(spark, "feed")
    ledger = Warehouse(spark, feed_dir).table(LEDGER)
    _complete_pending_moves(ledger, feed_dir)
    for source in SOURCES:
        files.make_folder(spark, table_path(feed_dir, source.feed))

    new_drops = _with_drop_key(drops)
    max_record_id = None
    max_ts = None
    if ledger.version():
        new_drops = new_drops.join(ledger.read(), "drop", "left_anti")
        max_record_id, max_ts = (
            ledger.read().agg(F.max("last_record"), F.max(DELIVERY_KEY[1])).first()
        )
    new_drops = materialize(new_drops)

    if not ledger.version() or not new_drops.isEmpty():
        lines = _with_drop_key(read_lines(new_drops.where(F.col("feed").isNotNull())))
        ingestion_ts = F.col("drop.dropped_ts")
        if landed_at:
            start = max(landed_at, max_ts + _TIMESTAMP_STEP) if max_ts else landed_at
            feed_window = Window.partitionBy("drop.feed").orderBy("drop.batch_date")
            ingestion_ts = timestamp_ntz_literal(start) + F.lit(_TIMESTAMP_STEP) * (
                F.dense_rank().over(feed_window) - 1
            )
        is_accepted = F.col("status").isin(*_ACCEPTED_STATUSES)
        classified = _classify_drops(new_drops, lines, ledger).withColumn(
            DELIVERY_KEY[1], F.when(is_accepted, ingestion_ts)
        )
        classified = materialize(classified)

        # Offset the record ids so that they preserve line order and exceed all existing ids.
        min_line_id = lines.agg(F.min("line_id")).first()[0] or 0
        id_offset = (
            0 if max_record_id is None else max(max_record_id + 1 - min_line_id, 0)
        )
        accepted = classified.where(is_accepted).select("drop", "ingestion_ts")
        records = lookup(data_lines(lines), accepted, ["drop"], "inner")
        records = records.withColumn("record_id", F.col("line_id") + id_offset)

        staging_name = f"draft-{uuid.uuid4().hex}"
        stage = partial(
            _stage_deliveries,
            records,
            draft_dir=posixpath.join(ledger.folder, staging_name),
        )
        parse_results = union_all(
            run_concurrently(spark, [partial(stage, source) for source in SOURCES])
        )
        counts = parse_results.groupBy("drop").agg(
            F.count_if("is_ok").alias("landed_rows"),
            F.count_if(~F.col("is_ok")).alias("rejected_rows"),
            F.max("record_id").alias("last_record"),
        )
        entries = classified.join(counts, "drop", "left").fillna(
            0, ["landed_rows", "rejected_rows"]
        )
        ledger.replace_keys(entries, ["drop"], draft=staging_name)
        _complete_pending_moves(ledger, feed_dir)
    return ledger.read().select("drop.*", "status", "landed_rows", "rejected_rows")


def _land_lines(
    lines: DataFrame, feed_dir: str | None, landed_at: dt.datetime | None
) -> DataFrame:
    def read_lines(drops: DataFrame) -> DataFrame:
        return lookup(
            _with_drop_key(lines), drops.select("drop"), ["drop"], "left_semi"
        )

    return land_drops(
        lines.select(*DROP_KEY).distinct(), read_lines, feed_dir, landed_at
    )


def land_csv_files(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str | None = None,
    drop_dir: str | None = None,
    since: dt.date | None = None,
    landed_at: dt.datetime = RUN_TIME,
) -> DataFrame:
    """Append new or changed CSV files to the raw feeds in `feed_dir`, and report on every file.

    Downstream jobs use `feed_dir` as their data directory. The files that one run finds for a day
    form a single delivery, and days are ingested in order starting at `landed_at`. Files already
    landed are not read again, and malformed lines go to a rejects table. Days before `since` are
    skipped.
    """
    is_in_range = ~(F.col("batch_date") < F.lit(since)).eqNullSafe(True)
    if drop_dir:
        drops = list_drops(spark, drop_dir).where(is_in_range)
        return land_drops(
            drops, partial(read_drops, drop_dir=drop_dir), feed_dir, landed_at
        )
    lines = read_table(spark, data_dir, "landed_lines").where(is_in_range)
    lines_with_null_ts = lines.withColumn(
        "dropped_ts", F.lit(None).cast("timestamp_ntz")
    )
    return _land_lines(lines_with_null_ts, feed_dir, landed_at)


def replay_dropped_files(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Build the raw feeds from an archive of files that were dropped daily under the same names.

    The archive is the `dropped_lines` table. Each monthly or rolling file becomes a delivery for
    the day it was written, with its drop time as the ingestion timestamp. Returns the status of
    every drop.
    """
    archived = read_table(spark, data_dir, "dropped_lines")
    drop_cols = parse_drop_path(F.col("path"), F.col("dropped_ts"))
    return _land_lines(
        archived.select(*drop_cols, "line_id", "line_no", "line_text"), feed_dir, None
    )
