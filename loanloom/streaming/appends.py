"""Streaming jobs that append to a table with exactly-once semantics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.concurrency import run_concurrently
from loanloom.functions.money import total_or_zero
from loanloom.operators.compare import compare_by_key
from loanloom.operators.joins import union_all
from loanloom.plans.feeds import LOAN_SYSTEMS, TERM_LOANS, LoanSystem
from loanloom.sources.csv_lines import OK, data_lines, parse_lines
from loanloom.sources.drops import UNPLACED, stream_drop_folder
from loanloom.sources.raw import MAX_FILES_PER_BATCH, stream_table
from loanloom.sources.scratch import materialize
from loanloom.sources.warehouse import Warehouse
from loanloom.streaming.runner import (
    append_once,
    process_available_batches,
    stream_feeds,
)

LOADED_LINES = "landing/streamed_loans"
REJECTED_LINES = "quarantine/streamed_loan_lines"
TERM_LOAN_REPORTS = "history/term_loan_reports"


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    drop_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Append valid rows from new loan files to the landing table and quarantine invalid lines.

    Reads the `landed_lines` table or, if `drop_dir` is given, the CSV files directly. The stream
    processes each path once, so use `land_csv_files` for files redelivered under the same name.
    Returns the loaded and rejected row counts and the total loaded amount per file.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    loaded_table = warehouse.table(LOADED_LINES)
    rejected_table = warehouse.table(REJECTED_LINES)
    if drop_dir:
        lines_df = stream_drop_folder(spark, drop_dir, files_per_batch)
    else:
        lines_df = data_lines(
            stream_table(spark, data_dir, "landed_lines", files_per_batch)
        )
    lineage_cols = ["feed", "file_name", "batch_date"]
    is_valid = F.col("status") == OK

    def parse_feed(batch_df: DataFrame, system: LoanSystem) -> DataFrame:
        parsed_df = parse_lines(
            batch_df.where(F.col("feed") == system.csv_folder), system.fields
        )
        return parsed_df.withColumnsRenamed(dict(system.mapping.renames))

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(
            union_all((parse_feed(batch_df, s) for s in LOAN_SYSTEMS), pad=True)
        )
        valid_df = parsed_df.where(is_valid).drop("status", "raw_line")
        rejected_df = parsed_df.where(~is_valid).select(
            *lineage_cols, "status", "raw_line"
        )
        unmatched_df = batch_df.where(F.isnull("feed")).withColumnRenamed(
            "line_text", "raw_line"
        )
        rejected_df = rejected_df.unionByName(
            unmatched_df.withColumn("status", F.lit(UNPLACED))
        )
        appends = [(loaded_table, valid_df), (rejected_table, rejected_df)]
        run_concurrently(
            spark, [partial(append_once, *args, batch_id) for args in appends]
        )

    process_available_batches(
        lines_df.select(*lineage_cols, "line_text"), loaded_table, ingest_batch
    )
    dfs_by_status = {
        "loaded": loaded_table.read(),
        "rejected": rejected_table.read().withColumn("loan_amount", F.lit(None)),
    }
    summary_df = compare_by_key(
        dfs_by_status, ["feed", "file_name"], {"loan_amount": total_or_zero}
    )
    return summary_df.select(
        "feed",
        "file_name",
        "loaded_rows",
        "rejected_rows",
        F.col("loaded_loan_amount").alias("total_amount"),
    )


def stream_drop_resent_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Append term loan records to the history table, dropping duplicates however late they arrive.

    Deduplicating against the table itself avoids unbounded streaming state. The table is
    partitioned by `batch_date`, and each batch reads and overwrites only the partitions it
    touches. Replaying a batch is idempotent.
    """
    table = Warehouse(spark, warehouse_dir).table(TERM_LOAN_REPORTS)
    stream_df = stream_feeds(spark, data_dir, files_per_batch).raw(TERM_LOANS)

    def append_deduplicated(batch_df: DataFrame, batch_id: int) -> None:
        if table.version():
            batch_dates = batch_df.agg(F.collect_set("batch_date")).first()[0]
            batch_df = batch_df.unionByName(
                table.read_partitions("batch_date", batch_dates)
            )
        table.replace_partitions(
            batch_df.distinct().hint("rebalance", "batch_date"), "batch_date"
        )

    process_available_batches(
        stream_df.select(*TERM_LOANS.fields.names, "batch_date"),
        table,
        append_deduplicated,
    )
    return table.read()
