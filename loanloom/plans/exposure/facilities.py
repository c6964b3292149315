"""Utilization of revolving facilities over time.

Facilities are reported at irregular intervals, and each report is valid until the next. All jobs
start from one report per facility and day, so the number of days bounds each window partition.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.functions.conditions import all_not_null
from loanloom.functions.dates import month_start, month_starts_between
from loanloom.functions.money import TOTAL, safe_divide, total_or_zero
from loanloom.operators.history import daily_window
from loanloom.plans.feeds import FACILITIES, Feeds
from loanloom.plans.period import RUN_DATE


def get_daily_facility_reports(feeds: Feeds) -> DataFrame:
    """Return the latest report per facility and day, dropping those where `drawn` is null."""
    reports = feeds.daily(FACILITIES).select(
        F.col("loan_id").alias("facility_id"),
        "batch_date",
        F.col("loan_amount").alias("credit_limit"),
        F.col("utilized_amount").alias("drawn"),
    )
    return reports.where(all_not_null("drawn"))


def exposure_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's change in drawn exposure into new facilities, drawdowns and repayments."""
    change = F.col("change")
    monthly_movements = (
        get_daily_facility_reports(Feeds.open(spark, data_dir))
        .withColumn(
            "change", F.col("drawn") - F.lag("drawn").over(daily_window("facility_id"))
        )
        .groupBy(month_start("batch_date").alias("report_month"))
        .agg(
            total_or_zero(F.when(change.isNull(), F.col("drawn"))).alias("new_amount"),
            total_or_zero(F.when(change > 0, change)).alias("drawdowns"),
            total_or_zero(F.when(change < 0, -change)).alias("repayments"),
        )
    )
    net_movement = F.col("new_amount") + F.col("drawdowns") - F.col("repayments")
    closing_balance = F.sum(net_movement).over(Window.orderBy("report_month"))
    return monthly_movements.select(
        "report_month",
        (closing_balance - net_movement).cast(TOTAL).alias("opening"),
        "new_amount",
        "drawdowns",
        "repayments",
        closing_balance.cast(TOTAL).alias("closing"),
    )


def average_daily_utilization(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Compute the average drawn amount, peak drawn amount and utilization per facility and month.

    Reports are weighted by the days they cover in a month instead of being exploded to daily rows.
    """
    day_before_next = F.date_sub(
        F.lead("batch_date").over(daily_window("facility_id")), 1
    )
    first_day = F.greatest("batch_date", "report_month")
    last_day = F.least("held_until", F.last_day("report_month"))
    intervals = (
        get_daily_facility_reports(Feeds.open(spark, data_dir))
        .where((F.col("credit_limit") > 0) & (F.col("batch_date") <= run_date))
        .withColumn("held_until", F.coalesce(day_before_next, F.lit(run_date)))
        .withColumn(
            "report_month", F.explode(month_starts_between("batch_date", "held_until"))
        )
        .withColumn("days", F.datediff(last_day, first_day) + 1)
    )
    weighted_drawn = F.sum(F.col("drawn") * F.col("days"))
    return intervals.groupBy("facility_id", "report_month").agg(
        F.sum("days").cast("int").alias("covered_days"),
        safe_divide(weighted_drawn, F.sum("days")).alias("avg_drawn"),
        F.max("drawn").alias("peak_drawn"),
        safe_divide(weighted_drawn, F.sum(F.col("credit_limit") * F.col("days"))).alias(
            "utilization"
        ),
    )


def over_limit_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive over-limit reports for a facility, and its cure date."""
    excess = F.col("drawn") - F.col("credit_limit")
    return (
        get_daily_facility_reports(Feeds.open(spark, data_dir))
        .where(all_not_null("credit_limit"))
        .withColumns(
            {
                "episode": F.count_if(excess <= 0).over(daily_window("facility_id")),
                "next_report": F.lead("batch_date").over(daily_window("facility_id")),
            }
        )
        .where(excess > 0)
        .groupBy("facility_id", "episode")
        .agg(
            F.min("batch_date").alias("start_date"),
            F.max("batch_date").alias("last_date"),
            F.max_by("next_report", "batch_date").alias("cured_date"),
            F.count("*").alias("reports"),
            F.max(excess).cast(TOTAL).alias("peak_excess"),
        )
        .drop("episode")
    )
