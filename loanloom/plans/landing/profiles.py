"""Column-level profiling of the raw feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.dates import month_start
from loanloom.functions.sketches import distinct_sketch
from loanloom.operators.joins import union_all
from loanloom.plans.feeds import LOAN_SYSTEMS, SOURCES, Feeds, Source
from loanloom.plans.suites import loan_rules
from loanloom.quality.rules import AcceptedValues

# The documented maximum length of each string column, in characters.
FIELD_WIDTHS = {
    "loan_id": 20,
    "account_id": 20,
    "customer_id": 20,
    "loan_product": 50,
    "customer_name": 200,
    "customer_industry": 100,
    "customer_country_cd": 2,
    "customer_state_cd": 2,
}


def check_field_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that exceed their documented length, before and after trimming."""
    feeds = Feeds.open(spark, data_dir)

    def build_length_stats(
        source: Source, canonical_name: str, max_length: int
    ) -> Column:
        name = source.mapping.source_name(canonical_name)
        return F.struct(
            F.lit(source.feed).alias("feed"),
            F.lit(name).alias("column_name"),
            F.lit(max_length).alias("max_allowed"),
            F.max(F.length(name)).alias("longest"),
            F.count_if(F.length(name) > max_length).alias("too_long"),
            F.count_if(F.length(F.trim(name)) > max_length).alias("too_long_trimmed"),
        )

    def profile_feed(source: Source) -> DataFrame:
        widths = [
            item
            for item in FIELD_WIDTHS.items()
            if item[0] in source.mapping.schema.names
        ]
        column_stats = F.array(*(build_length_stats(source, *item) for item in widths))
        return (
            feeds.raw(source)
            .agg(column_stats.alias("columns"))
            .select(F.inline("columns"))
        )

    return union_all(map(profile_feed, SOURCES))


def unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that violate an accepted-values rule, with their counts and date ranges."""
    feeds = Feeds.open(spark, data_dir)
    violations = union_all(
        feeds.rows(system)
        .where(rule.is_broken())
        .select(
            F.lit(system.feed).alias("feed"),
            F.lit(system.mapping.source_name(rule.column)).alias("column_name"),
            F.col(rule.column).cast("string").alias("bad_value"),
            "loan_id",
            "batch_date",
        )
        for system in LOAN_SYSTEMS
        for rule in loan_rules(system)
        if isinstance(rule, AcceptedValues)
    )
    return violations.groupBy("feed", "column_name", "bad_value").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("loan_id").alias("loans"),
        F.min("batch_date").alias("first_batch_date"),
        F.max("batch_date").alias("last_batch_date"),
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly null counts and approximate distinct counts for each source column.

    This reveals data drift before any declared test fails. Each feed is scanned once, and each
    task shuffles only one fixed-size sketch per column and month.
    """
    feeds = Feeds.open(spark, data_dir)

    def build_column_stats(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.hll_sketch_estimate(distinct_sketch(name)).alias("approx_distinct"),
        )

    return union_all(
        feeds.raw(source)
        .groupBy(month_start("batch_date").alias("batch_month"))
        .agg(F.array(*map(build_column_stats, source.fields.names)).alias("columns"))
        .select(F.lit(source.feed).alias("feed"), "batch_month", F.inline("columns"))
        for source in SOURCES
    )
