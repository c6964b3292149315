"""Streaming data quality monitoring for the facility feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.plans.feeds import FACILITIES
from loanloom.plans.layout import results_table
from loanloom.plans.suites import loan_rules, utilization_rule
from loanloom.quality.rules import NotNull
from loanloom.quality.screening import violates_any_rule
from loanloom.sources.raw import MAX_FILES_PER_BATCH
from loanloom.sources.warehouse import Warehouse
from loanloom.streaming.runner import process_available_batches, stream_feeds

WEEKLY_FAILURES = results_table("facility_stream")

# Maps each invalid-value metric to the columns whose rules it covers.
_INVALID_VALUES = {
    "bad_ids": ("loan_id", "account_id", "customer_id"),
    "future_dates": ("origination_date",),
    "bad_products": ("loan_product",),
    "bad_limits": ("loan_amount",),
    "bad_utilization": ("utilized_amount",),
}


def count_weekly_failures(facilities_df: DataFrame) -> DataFrame:
    """Count failing rows per rule category and ingestion week, for batch or streaming input."""
    rules = [*loan_rules(FACILITIES), utilization_rule()]
    not_null_rules = [rule for rule in rules if isinstance(rule, NotNull)]

    def is_invalid(columns: tuple[str, ...]) -> Column:
        return violates_any_rule(
            [r for r in rules if r.column in columns and r not in not_null_rules]
        )

    week_start = F.trunc(F.col("ingestion_ts").cast("date"), "week").alias("week_start")
    return facilities_df.groupBy(week_start).agg(
        F.count("*").alias("row_count"),
        F.count_if(violates_any_rule(not_null_rules)).alias("missing_values"),
        *(
            F.count_if(is_invalid(columns)).alias(name)
            for name, columns in _INVALID_VALUES.items()
        ),
    )


def stream_dq_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Count weekly rule failures in the facility stream to detect declining source data quality.

    The streaming state is one row per week. There is no watermark, so late rows are still counted.
    """
    table = Warehouse(spark, warehouse_dir).table(WEEKLY_FAILURES)
    counts_df = count_weekly_failures(
        stream_feeds(spark, data_dir, files_per_batch).rows(FACILITIES)
    )
    process_available_batches(
        counts_df,
        table,
        lambda batch_df, _: table.replace(batch_df),
        output_mode="complete",
    )
    return table.read()
