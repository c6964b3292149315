"""Control totals that account for every raw row processed by the production load.

The load deduplicates by id, so tests on its output tables cannot detect null or duplicate ids.
These totals do detect them, and the key checks based on them can block a run.
"""

import datetime as dt
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.concurrency import run_concurrently
from loanloom.functions.conditions import all_of, all_not_null
from loanloom.functions.dates import is_in_dates
from loanloom.functions.money import total_or_zero
from loanloom.operators.compare import compare_by_key
from loanloom.operators.deliveries import DELIVERY_KEY, previous_watermark
from loanloom.operators.joins import broadcast_if_small, union_all
from loanloom.operators.latest import (
    RECORD_ORDER,
    restore_source_timestamps,
    latest_per_key,
)
from loanloom.operators.skew import (
    KeyDistribution,
    key_bucket,
    get_shuffle_partitions,
    key_distribution_from_counts,
)
from loanloom.plans.feeds import (
    CUSTOMERS,
    LOAN_SYSTEMS,
    SOURCES,
    Feeds,
    LoanSystem,
    Source,
)
from loanloom.plans.layout import results_table
from loanloom.plans.period import RUN_DATE
from loanloom.plans.progress import get_backlog
from loanloom.plans.structured.loans import load_system_incrementally
from loanloom.quality.gate import Result, enforce_gate
from loanloom.quality.rules import ERROR, PASS
from loanloom.sources.warehouse import Warehouse

CONTROL_TOTALS = results_table("control_totals")

_FEED_DELIVERY_KEY = ["feed", *DELIVERY_KEY]


def _union_raw_records(feeds: Feeds) -> DataFrame:
    """Union the raw rows of all feeds, with their `id`, `amount` and `has_watermark` flag."""

    def select_records(source: Source) -> DataFrame:
        is_loan = isinstance(source, LoanSystem)
        is_correction = F.col("batch_date").isin(feeds.withdrawn_days(source))
        return feeds.rows(source).select(
            F.lit(source.feed).alias("feed"),
            *RECORD_ORDER,
            F.col(source.key).alias("id"),
            (F.col("loan_amount") if is_loan else F.lit(None)).alias("amount"),
            (F.lit(is_loan) & ~is_correction).alias("has_watermark"),
        )

    return union_all(map(select_records, SOURCES))


class FeedProfile(NamedTuple):
    """The row `count` of each delivery across all feeds, and the key distribution of their ids."""

    deliveries: DataFrame
    ids: KeyDistribution

    def deliveries_of(self, source: Source) -> DataFrame:
        """Return the deliveries of the given source."""
        return self.deliveries.where(F.col("feed") == source.feed)


def profile_feeds(feeds: Feeds) -> FeedProfile:
    """Count rows per delivery and per id hash bucket in a single scan."""
    bucket = key_bucket(["id"])
    delivery_cols = [*_FEED_DELIVERY_KEY, "has_watermark"]
    records = _union_raw_records(feeds).withColumn("bucket", bucket)
    grouped = records.groupingSets(
        [delivery_cols, ["bucket"]], *delivery_cols, "bucket"
    )
    counts = broadcast_if_small(grouped.count())
    bucket_sizes = dict(
        counts.where(all_not_null("bucket")).select("bucket", "count").collect()
    )
    # Coalesce to one partition so the deliveries can be grouped and ranked without a shuffle.
    deliveries = counts.where(F.isnull("bucket")).drop("bucket").coalesce(1)
    return FeedProfile(
        deliveries, key_distribution_from_counts(records, bucket, bucket_sizes)
    )


def _with_late_flag(df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add a `late` flag for rows whose batch date is at or before the previous watermark."""
    watermarked = deliveries.where("has_watermark").select(_FEED_DELIVERY_KEY)
    late_df = watermarked.withColumn(
        "late", F.col("batch_date") <= previous_watermark()
    ).where("late")
    return df.join(broadcast_if_small(late_df), _FEED_DELIVERY_KEY, "left").fillna(
        False, ["late"]
    )


def _with_latest_and_duplicate_flags(
    df: DataFrame, distribution: KeyDistribution
) -> DataFrame:
    """Add `is_newest` (latest per id) and `is_repeat` (duplicate in a delivery) in one shuffle.

    Hot keys are pre-aggregated to their last row per delivery to bound the window partition size.
    An output row can therefore represent several raw rows: `rows` holds their count and
    `raw_amount` their total amount.
    """
    df = df.withColumns({"rows": F.lit(1), "raw_amount": F.lit(None)})
    if distribution.is_hot is not None:
        hot_keys = df.where(distribution.is_hot).groupBy(
            "id", *_FEED_DELIVERY_KEY, "late"
        )
        hot_keys = hot_keys.agg(
            F.count("*").alias("rows"),
            F.sum("amount").alias("raw_amount"),
            F.max("record_id").alias("record_id"),
            F.max_by("amount", "record_id").alias("amount"),
        )
        df = union_all([df.where(~distribution.is_hot), hot_keys], pad=True)
    if distribution.tasks > get_shuffle_partitions(df):
        df = df.repartition(distribution.tasks, "id")

    window = Window.partitionBy("id", "feed", "late").orderBy(
        *map(F.desc, RECORD_ORDER)
    )
    is_latest = F.row_number().over(window) == 1
    same_delivery = all_of(
        F.lag(c).over(window).eqNullSafe(F.col(c)) for c in DELIVERY_KEY
    )
    flagged = df.withColumns(
        {"is_newest": is_latest, "is_repeat": ~is_latest & same_delivery}
    )
    # Derive these after the window so that each amount is shuffled only once.
    return flagged.withColumns(
        {
            "raw_amount": F.coalesce("raw_amount", "amount"),
            "last_amount": F.when(all_not_null("record_id"), F.col("amount")),
        }
    )


def control_totals(feeds: Feeds, profile: FeedProfile | None = None) -> DataFrame:
    """Return one row per feed and delivery, with its raw rows counted by load outcome."""
    deliveries, distribution = profile or profile_feeds(feeds)
    flagged = _with_latest_and_duplicate_flags(
        _with_late_flag(_union_raw_records(feeds), deliveries), distribution
    )

    def count_raw_rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    def sum_loan_amount(amount: Column) -> Column:
        return F.when(F.col("feed") != CUSTOMERS.feed, total_or_zero(amount))

    is_late = F.col("late")
    is_loaded = ~is_late & F.col("id").isNotNull()
    is_kept = is_loaded & F.col("is_newest")
    loaded_ids = F.count_if(is_loaded & ~F.col("is_repeat"))
    null_ids = count_raw_rows(~is_late & F.isnull("id"))
    duplicates = count_raw_rows(is_loaded) - loaded_ids
    key_status = (
        F.when(is_late, "skipped")
        .when(null_ids + duplicates > 0, "failed")
        .otherwise("passed")
    )
    totals = flagged.groupBy(*_FEED_DELIVERY_KEY, is_late).agg(
        F.sum("rows").alias("raw_rows"),
        count_raw_rows(is_late).alias("late_rows"),
        null_ids.alias("null_id_rows"),
        duplicates.alias("repeated_rows"),
        (loaded_ids - F.count_if(is_kept)).alias("superseded_rows"),
        F.count_if(is_kept).alias("kept_rows"),
        sum_loan_amount(F.col("raw_amount")).alias("raw_amount"),
        sum_loan_amount(F.when(is_kept, F.col("last_amount"))).alias("kept_amount"),
        key_status.alias("key_gate"),
    )
    return totals.drop("late")


def update_control_totals(
    warehouse: Warehouse,
    feeds: Feeds,
    run_date: dt.date,
    profile: FeedProfile | None = None,
) -> None:
    """Upsert the totals of new deliveries and record the batch dates pending key checks.

    A date is pending until a run for a different run date has passed its deliveries through the
    key checks. Totals are recomputed from the earliest new date onward; earlier totals keep their
    original values. Pass a `profile` of the complete feeds to avoid profiling them again.
    """
    table = warehouse.table(CONTROL_TOTALS)
    deliveries = profile.deliveries if profile else None
    backlog = get_backlog(table, feeds, SOURCES, deliveries)
    metadata = table.notes()
    passed_on_other_date = metadata.get("let_through_on") not in (None, str(run_date))
    if metadata and not backlog and not passed_on_other_date:
        return
    carried_over = {} if passed_on_other_date else metadata.get("days_at_gate", {})
    pending_dates = {
        feed: [*{*map(str, dates), *carried_over.get(feed, ())}]
        for feed, dates in backlog.days.items()
    }

    def read_recent_batches(feed: str) -> DataFrame:
        # Earlier batch dates do not affect whether a row is late or superseded.
        start_date = min(backlog.days[feed], default=dt.date.max)
        return feeds.table(feed).where(F.col("batch_date") >= start_date)

    totals = control_totals(replace(feeds, table=read_recent_batches), profile)
    table.replace_keys(
        totals,
        _FEED_DELIVERY_KEY,
        days_at_gate=pending_dates,
        let_through_on=None,
        **backlog.notes,
    )


def key_gate_results(warehouse: Warehouse, feeds: Feeds) -> list[Result]:
    """Count null and duplicate ids per source on pending dates, excluding withdrawn deliveries."""
    table = warehouse.table(CONTROL_TOTALS)
    if not (pending_dates := table.notes().get("days_at_gate")):
        return []

    def count_key_violations(source: Source) -> Column:
        is_pending = (F.col("feed") == source.feed) & is_in_dates(
            "batch_date", pending_dates[source.feed]
        )
        in_scope = is_pending & ~feeds.is_withdrawn(source)
        return F.sum(F.when(in_scope, F.col("null_id_rows") + F.col("repeated_rows")))

    failures = table.read().agg(*map(count_key_violations, SOURCES)).first()
    return [
        _build_result(source, "key_gate", n or 0)
        for source, n in zip(SOURCES, failures)
    ]


def mark_key_checks_passed(warehouse: Warehouse, run_date: dt.date) -> None:
    """Record that a run got past the key checks, so that later runs reset the pending dates."""
    table = warehouse.table(CONTROL_TOTALS)
    if table.notes().get("let_through_on", run_date) is None:
        table.annotate(let_through_on=str(run_date))


def _build_result(source: Source, test_name: str, failures: int) -> Result:
    return Result(
        source.table,
        test_name,
        source.key,
        ERROR,
        failures,
        ERROR if failures else PASS,
    )


def tie_out(warehouse: Warehouse, system: LoanSystem) -> Result:
    """Count the deliveries whose kept row count or amount differs from the system's table."""
    totals = warehouse.read(CONTROL_TOTALS).where(F.col("feed") == system.feed)
    loans = restore_source_timestamps(warehouse.read(system.table))
    loans = loans.withColumns(
        {"kept_rows": F.lit(1), "kept_amount": F.col("loan_amount")}
    )
    measures = dict.fromkeys(["kept_rows", "kept_amount"], total_or_zero)
    comparison = compare_by_key(
        {"counted": totals, "stored": loans}, DELIVERY_KEY, measures
    )
    mismatches = comparison.where(
        " OR ".join(f"counted_{name} != stored_{name}" for name in measures)
    )
    return _build_result(system, "control_totals", mismatches.count())


def load_control_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Count each delivery's rows as late, null id, duplicate, superseded or kept.

    The loan tables are loaded incrementally and reconciled against the totals. This job is
    non-blocking: mismatches are stored as test results and logged.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    feeds = Feeds.open(spark, data_dir, warehouse)
    table = warehouse.table(CONTROL_TOTALS)
    profile = profile_feeds(feeds)

    def write_totals() -> None:
        table.replace(control_totals(feeds, profile))

    def load_loans(system: LoanSystem) -> None:
        load_system_incrementally(
            warehouse, feeds, system, latest_per_key, profile.deliveries_of(system)
        )

    run_concurrently(
        spark, [write_totals, *(partial(load_loans, system) for system in LOAN_SYSTEMS)]
    )
    results = run_concurrently(
        spark, [partial(tie_out, warehouse, s) for s in LOAN_SYSTEMS]
    )
    enforce_gate(
        results, warehouse.table(results_table("loads")), run_date, blocking=False
    )
    return table.read()
