"""Select complete deliveries from a feed.

A delivery is the set of feed rows with the same `batch_date` and `ingestion_ts`. One delivery can
make up a large share of a feed, so the feed is never shuffled by delivery. Instead, deliveries are
selected from a summary with one row per business day, and the feed is filtered without a shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.dates import timestamp_ntz_literal
from loanloom.operators.joins import broadcast_if_small

DELIVERY_KEY = ("batch_date", "ingestion_ts")


def filter_to_deliveries(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the feed rows that belong to the given deliveries."""
    delivery_keys = broadcast_if_small(deliveries.select(*DELIVERY_KEY))
    return feed.join(delivery_keys, list(DELIVERY_KEY), "left_semi").select(
        feed.columns
    )


def flag_delivery_rows(
    feed: DataFrame, deliveries: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` that marks the feed rows belonging to the given deliveries."""
    delivery_keys = broadcast_if_small(
        deliveries.select(*DELIVERY_KEY, F.lit(True).alias(flag_col))
    )
    flagged = feed.join(delivery_keys, list(DELIVERY_KEY), "left")
    return flagged.select(*feed.columns, F.col(flag_col).isNotNull().alias(flag_col))


def get_latest_delivery(feed: DataFrame) -> DataFrame:
    """Return the last-ingested delivery of the latest business day, as at most one row."""
    return feed.select(*DELIVERY_KEY).orderBy(*map(F.desc, DELIVERY_KEY)).limit(1)


def filter_to_latest_delivery(feed: DataFrame) -> DataFrame:
    """Filter to the latest delivery, using literal predicates so the scan can skip other files."""
    latest = get_latest_delivery(feed).first()
    if latest is None:
        return feed
    return feed.where(
        (F.col("batch_date") == latest.batch_date)
        & (F.col("ingestion_ts") == timestamp_ntz_literal(latest.ingestion_ts))
    )


def get_last_delivery_per_day(feed: DataFrame) -> DataFrame:
    """Return the last-ingested delivery of each business day."""
    return feed.groupBy("batch_date").agg(F.max("ingestion_ts").alias("ingestion_ts"))


def get_first_delivery_per_day(
    feed: DataFrame, is_aggregated: bool = False
) -> DataFrame:
    """Return each business day's first delivery, flagged `in_time` if a watermark load accepts it.

    A watermark load processes deliveries in arrival order, and each accepted delivery advances the
    watermark to its day. A delivery is therefore accepted if and only if nothing for the same or a
    later day arrived before it, so any backlog can be evaluated in one pass. `first_rows` is the
    delivery's row count, and `rows` is the day's total up to its `last_arrival`. Set
    `is_aggregated` if the feed already has one row per delivery, with its row count in `count`.
    """
    deliveries = feed if is_aggregated else feed.groupBy(*DELIVERY_KEY).count()
    daily_summary = deliveries.groupBy("batch_date").agg(
        F.min("ingestion_ts").alias("ingestion_ts"),
        F.min_by("count", "ingestion_ts").alias("first_rows"),
        F.sum("count").alias("rows"),
        F.max("ingestion_ts").alias("last_arrival"),
    )
    running_min_ts = F.min("ingestion_ts").over(Window.orderBy(F.desc("batch_date")))
    return daily_summary.withColumn("in_time", F.col("ingestion_ts") == running_min_ts)


def get_deliveries_past_watermark(feed: DataFrame) -> DataFrame:
    """Return the deliveries that a watermark load of the entire feed accepts."""
    return get_first_delivery_per_day(feed).where("in_time").select(*DELIVERY_KEY)


def previous_watermark() -> Column:
    """For each delivery, return the maximum `batch_date` previously ingested for its `feed`."""
    return F.expr(
        "max(batch_date) OVER (PARTITION BY feed ORDER BY ingestion_ts"
        " RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"
    )
