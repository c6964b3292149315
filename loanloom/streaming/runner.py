"""Helpers for running streaming queries that write to warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans.feeds import Feeds
from loanloom.sources.literal import create_local_dataframe
from loanloom.sources.raw import stream_table
from loanloom.sources.warehouse import Table


def stream_feeds(spark: SparkSession, data_dir: str, files_per_batch: int) -> Feeds:
    """Return the feeds in a data directory as streaming sources."""
    return Feeds(lambda name: stream_table(spark, data_dir, name, files_per_batch))


def process_available_batches(
    stream_df: DataFrame,
    table: Table,
    apply_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Run `apply_batch` on each micro-batch available since the table's checkpoint, then stop."""
    query = (
        stream_df.writeStream.foreachBatch(apply_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{table.folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if table.version() == 0:
        # No data has landed yet. Apply an empty batch so the output tables are still created.
        apply_batch(create_local_dataframe(table.spark, [], stream_df.schema), -1)


def append_once(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently, skipping it if `batch_id` was the last one committed."""
    if table.notes().get("batch_id") != batch_id:
        table.append(rows, batch_id=batch_id)
