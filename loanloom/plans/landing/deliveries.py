"""Delivery checks for completeness, timeliness, key uniqueness and data quality."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.deliveries import DELIVERY_KEY, previous_watermark
from loanloom.operators.joins import broadcast_if_small, lookup, union_all, anti_join
from loanloom.plans.feeds import LOAN_SYSTEMS, SOURCES, Feeds, Source
from loanloom.plans.period import FIRST_DAY, RUN_DATE, date_range
from loanloom.plans.suites import structured_suite
from loanloom.quality.evaluate import collect_failing_rows
from loanloom.quality.rules import RowRule
from loanloom.sources.literal import create_local_dataframe
from loanloom.sources.scratch import materialize


def build_delivery_schedule(
    spark: SparkSession,
    first_day: dt.date,
    last_day: dt.date,
    daily_customers: bool = False,
) -> DataFrame:
    """Return one row per expected `feed` and `batch_date`, with its `due` timestamp."""
    schedule = (
        (source.feed, day, dt.datetime.combine(day, dt.time(source.due_hour)))
        for source in SOURCES
        for day in date_range(first_day, last_day)
        if source.is_due(day, daily_customers)
    )
    return create_local_dataframe(
        spark, schedule, "feed string, batch_date date, due timestamp_ntz"
    )


def get_received_deliveries(feeds: Feeds) -> DataFrame:
    """Return the delivery count, row count and first arrival time per `feed` and `batch_date`."""
    rows = union_all(
        feeds.raw(source).select(F.lit(source.feed).alias("feed"), *DELIVERY_KEY)
        for source in SOURCES
    )
    return rows.groupBy("feed", "batch_date").agg(
        F.count_distinct("ingestion_ts").alias("deliveries"),
        F.count("*").alias("row_count"),
        F.min("ingestion_ts").alias("first_arrival"),
    )


def feed_arrival_check(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = FIRST_DAY,
    last_day: dt.date = RUN_DATE,
    daily_customers: bool = False,
) -> DataFrame:
    """Classify the delivery for each feed and batch date as on time, late, missing or unexpected.

    Loan feeds are due every evening. The customer feed is due on the last evening of each month,
    or every evening if `daily_customers` is set.
    """
    expected = build_delivery_schedule(spark, first_day, last_day, daily_customers)
    joined = expected.join(
        get_received_deliveries(Feeds.open(spark, data_dir)),
        ["feed", "batch_date"],
        "full",
    )
    status = (
        F.when(F.isnull("due"), "unexpected")
        .when(F.isnull("first_arrival"), "missing")
        .when(F.col("first_arrival") > F.col("due"), "late")
        .otherwise("on_time")
    )
    return joined.fillna(0).select(
        "feed",
        "batch_date",
        "deliveries",
        "row_count",
        "first_arrival",
        status.alias("status"),
    )


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List deliveries dropped by the watermark, counting loans found in no accepted delivery."""
    feeds = Feeds.open(spark, data_dir)
    key_columns = ["feed", *DELIVERY_KEY]
    rows = union_all(
        feeds.rows(system).select(
            F.lit(system.feed).alias("feed"), *DELIVERY_KEY, "loan_id"
        )
        for system in LOAN_SYSTEMS
    )
    dropped = materialize(
        rows.groupBy(key_columns)
        .agg(F.count("*").alias("dropped_rows"))
        .withColumn("watermark", previous_watermark())
        .where(F.col("batch_date") <= F.col("watermark"))
    )
    dropped_keys = broadcast_if_small(dropped.select(key_columns))
    late, accepted = (
        rows.join(dropped_keys, key_columns, how) for how in ("left_semi", "left_anti")
    )
    lost_loan_counts = (
        anti_join(late, accepted, ["feed", "loan_id"])
        .groupBy(key_columns)
        .agg(F.count_distinct("loan_id").alias("lost_loans"))
    )
    return dropped.join(lost_loan_counts, key_columns, "left").select(
        *key_columns,
        "watermark",
        F.datediff("watermark", "batch_date").alias("days_behind"),
        "dropped_rows",
        F.coalesce("lost_loans", F.lit(0)).alias("lost_loans"),
    )


def duplicate_keys_in_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys within each delivery, and whether their rows are identical or conflict.

    `versions` greater than one indicates a conflict. Full rows are compared only for the few keys
    that a count over the key columns has identified as duplicates.
    """
    feeds = Feeds.open(spark, data_dir)
    key = ["feed", *DELIVERY_KEY, "key_value"]

    def get_keyed_rows(source: Source) -> DataFrame:
        key_value = F.col(source.mapping.source_name(source.key))
        rows = feeds.raw(source).where(key_value.isNotNull())
        return rows.withColumns({"feed": F.lit(source.feed), "key_value": key_value})

    counts = (
        union_all(get_keyed_rows(source).select(key) for source in SOURCES)
        .groupBy(key)
        .count()
    )
    duplicate_keys = materialize(counts.where(F.col("count") > 1).select(key))
    # Rows that share a record ID are exact duplicates, so each record belongs to a single version.
    versions = union_all(
        lookup(get_keyed_rows(source), duplicate_keys, key, "left_semi")
        .groupBy(*key, *source.fields.names)
        .agg(F.count("*").alias("rows"), F.count_distinct("record_id").alias("records"))
        .select(*key, "rows", "records")
        for source in SOURCES
    )
    return versions.groupBy(key).agg(
        F.sum("rows").alias("row_count"),
        F.sum("records").alias("records"),
        F.count("*").alias("versions"),
    )


def dq_delivery_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failing rows per delivery and row-level data quality rule.

    The result shows why a delivery is blocked and when an issue first appeared. A loan's
    origination date must not be later than its delivery's batch date.
    """
    feeds = Feeds.open(spark, data_dir)
    suite = structured_suite()

    def get_failures(source: Source) -> DataFrame:
        rules = [rule for rule in suite[source.table] if isinstance(rule, RowRule)]
        rows = collect_failing_rows(
            {source.feed: feeds.rows(source)}, source.feed, rules
        )
        feed = F.lit(source.feed).alias("feed")
        return rows.select(feed, *DELIVERY_KEY, "test", "column_name", "severity")

    failures = union_all(map(get_failures, SOURCES))
    return failures.groupBy(failures.columns).agg(F.count("*").alias("failing_rows"))
