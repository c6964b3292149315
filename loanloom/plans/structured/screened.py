"""Loads that validate records first and keep invalid ones out of the structured layer."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.operators.compare import compare_by_key
from loanloom.operators.deliveries import (
    DELIVERY_KEY,
    get_last_delivery_per_day,
    filter_to_deliveries,
)
from loanloom.operators.joins import union_all, anti_join
from loanloom.operators.latest import latest_per_key
from loanloom.operators.loads import upsert_newer_records
from loanloom.operators.mapping import apply_mapping
from loanloom.plans.feeds import FACILITIES, LOAN_SYSTEMS, Feeds
from loanloom.plans.period import RUN_DATE
from loanloom.plans.suites import loan_rules
from loanloom.quality.screening import (
    violates_any_rule,
    summarize_deliveries,
    split_by_rules,
)
from loanloom.sources.scratch import materialize
from loanloom.sources.warehouse import Warehouse

CLEAN_LOANS = "structured/clean_loan_records"
QUARANTINED_LOANS = "quarantine/loan_records"
HELD_FACILITIES = "quarantine/facility_deliveries"
RELEASED_DELIVERIES = "runs/released_deliveries"


def split_loan_rows(
    feeds: Feeds,
    as_of: dt.date,
    before_split: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> tuple[DataFrame, DataFrame]:
    """Split loan rows by their source system's rules into valid and invalid rows.

    Invalid rows include `broken_rules`. `before_split` is applied to each system's rows; see
    `split_by_rules`.
    """
    splits = [
        split_by_rules(feeds.rows(s), loan_rules(s, as_of), before_split)
        for s in LOAN_SYSTEMS
    ]
    # With `source_system` as a literal, a filter on it prunes the scans of the other systems.
    valid_df = union_all(
        df.withColumn("source_system", F.lit(system.code))
        for system, (df, _) in zip(LOAN_SYSTEMS, splits, strict=True)
    )
    return valid_df, union_all(invalid_df for _, invalid_df in splits)


def quarantine_loan_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Write each loan record to the clean or quarantine table and return all rule violations."""
    warehouse = Warehouse(spark, warehouse_dir)
    valid_df, invalid_df = split_loan_rows(
        Feeds.open(spark, data_dir, warehouse), run_date
    )
    warehouse.replace_all(
        {CLEAN_LOANS: valid_df.distinct(), QUARANTINED_LOANS: invalid_df.distinct()}
    )
    violations_df = warehouse.read(QUARANTINED_LOANS).withColumn(
        "rule", F.explode("broken_rules")
    )
    return violations_df.select(
        "source_system",
        "record_id",
        F.substring_index("rule", ":", 1).alias("column_name"),
        F.substring_index("rule", ":", -1).alias("problem"),
        "loan_id",
        "batch_date",
    )


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep rows that pass all row-level rules and have no conflicting record in their delivery."""
    key = [*DELIVERY_KEY, "loan_id"]
    conflict_flags_df = df.groupBy(key).agg(
        (F.min("record_id") != F.max("record_id")).alias("conflict")
    )
    valid_df = df.where(~violates_any_rule(loan_rules(FACILITIES)))
    return anti_join(valid_df, conflict_flags_df.where("conflict"), key)


def publish_clean_deliveries(warehouse: Warehouse, feeds: Feeds) -> DataFrame:
    """Rebuild the facility and held-delivery tables, and return each delivery's `passed` flag.

    Released rows stay in the facility table until a later delivery for the same day passes
    validation or is itself released.
    """
    facilities_df = feeds.rows(FACILITIES)
    summary_df = summarize_deliveries(facilities_df, loan_rules(FACILITIES), "loan_id")
    is_clean = (F.col("bad_rows") == 0) & (F.col("repeated_ids") == 0)
    validation_df = materialize(summary_df.withColumn("passed", is_clean))
    passed_df = validation_df.where("passed").select(*DELIVERY_KEY)
    published_df = filter_to_deliveries(facilities_df, passed_df)
    if (
        released_df := warehouse.table(RELEASED_DELIVERIES).read_if_exists()
    ) is not None:
        active_releases_df = get_last_delivery_per_day(
            passed_df.unionByName(released_df)
        ).intersect(released_df)
        published_df = published_df.unionByName(
            _filter_valid_rows(filter_to_deliveries(facilities_df, active_releases_df))
        )
    warehouse.replace_all(
        {
            FACILITIES.table: latest_per_key(published_df, ["loan_id"]),
            HELD_FACILITIES: filter_to_deliveries(
                feeds.raw(FACILITIES), validation_df.where("NOT passed")
            ),
        }
    )
    return validation_df


def gated_facility_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the facility deliveries that pass every test and quarantine the others in full.

    Held deliveries are stored in raw form. Returns the status of each delivery and the number of
    facilities whose current row comes from it.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    validation_df = publish_clean_deliveries(
        warehouse, Feeds.open(spark, data_dir, warehouse)
    )
    current_counts_df = warehouse.read(FACILITIES.table).groupBy(*DELIVERY_KEY).count()
    return validation_df.join(current_counts_df, list(DELIVERY_KEY), "left").select(
        *validation_df.drop("passed").columns,
        F.when(F.col("passed"), "published").otherwise("held").alias("status"),
        F.coalesce("count", F.lit(0)).alias("current_rows"),
    )


def release_held_deliveries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Release the valid rows of held facility deliveries, for use when no correction is expected.

    Runs the gated load first. A `resent` delivery is superseded by the later one, so none of its
    rows are released. In other deliveries, a row is released if it passes all row-level rules and
    the delivery has no other record with its ID. Released rows are upserted into the facility table
    when newer than the stored row, and later gated loads preserve them. Returns each held delivery
    with its counts of released rows, rows still held and rows applied by this run.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    validation_df = publish_clean_deliveries(
        warehouse, Feeds.open(spark, data_dir, warehouse)
    )
    latest_ingestion_ts = F.max("ingestion_ts").over(Window.partitionBy("batch_date"))
    deliveries_df = validation_df.withColumn(
        "resent", F.col("ingestion_ts") < latest_ingestion_ts
    )
    releases_table = warehouse.table(RELEASED_DELIVERIES)
    previous_releases_df = releases_table.read_if_exists()
    releases_table.replace(
        deliveries_df.where("NOT passed AND NOT resent").select(*DELIVERY_KEY)
    )

    held_df = apply_mapping(warehouse.read(HELD_FACILITIES), FACILITIES.mapping)
    released_df = materialize(
        _filter_valid_rows(filter_to_deliveries(held_df, releases_table.read()))
    )
    applied_df = upsert_newer_records(
        warehouse.table(FACILITIES.table), released_df, ["loan_id"]
    )
    if (
        previous_releases_df is not None
        and not previous_releases_df.subtract(releases_table.read()).isEmpty()
    ):
        publish_clean_deliveries(warehouse, Feeds.open(spark, data_dir, warehouse))

    counts_df = compare_by_key(
        {"all": held_df, "released": released_df, "applied": applied_df}, DELIVERY_KEY
    )
    held_count = (F.col("all_rows") - F.col("released_rows")).alias("held_rows")
    report_df = counts_df.join(deliveries_df, list(DELIVERY_KEY))
    return report_df.select(
        *DELIVERY_KEY, "resent", "released_rows", held_count, "applied_rows"
    )
