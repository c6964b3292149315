"""Tests that query plans handle data skew and minimize shuffles and I/O at cluster scale."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators import skew
from loanloom.operators.history import build_scd2_history
from loanloom.operators.joins import broadcast_if_small, lookup
from loanloom.operators.latest import latest_per_key, latest_per_period
from loanloom.operators.merge import last_load_per_key, merge_upsert
from loanloom.plain_sql import get_job_sql
from loanloom.plans.audits.controls import (
    CONTROL_TOTALS,
    control_totals,
    load_control_totals,
)
from loanloom.plans.exposure.facilities import average_daily_utilization
from loanloom.plans.feeds import CUSTOMERS, FACILITIES, LOAN_SYSTEMS, Feeds
from loanloom.plans.history.accounts import scd2_account_owners
from loanloom.plans.layout import CuratedTables
from loanloom.plans.period import RUN_TIME
from loanloom.plans.runs.daily import DailyRun
from loanloom.plans.sales.links import build_linked_facts, build_linked_sales
from loanloom.plans.sales.refresh import refresh_sales
from loanloom.plans.structured.loans import load_system_incrementally
from loanloom.sources.scratch import materialize
from loanloom.sources.warehouse import Warehouse
from loanloom.streaming.upserts import facility_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    row_multiset,
    day,
    facility_row,
    with_row_counter,
    get_physical_plan,
    term_loan,
    write_tables,
)

KEY_COLUMNS = ["loan_id"]

# Spark detects skew from compressed partition sizes, so it would miss the hot key with far fewer rows.
NUM_ROWS = 150_000
NUM_HOT_KEY_ROWS = NUM_ROWS // 3


@pytest.fixture
def like_a_cluster(configure):
    """Simulate large tables by disabling auto-broadcast and lowering the AQE skew thresholds."""
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )


def create_skewed_ids(spark, column_name: str) -> DataFrame:
    row_id = F.col("id")
    skewed_key = F.when(row_id % 3 == 0, 0).otherwise(row_id).cast("string")
    return spark.range(NUM_ROWS, numPartitions=8).withColumn(column_name, skewed_key)


def create_wide_curated_df(spark) -> DataFrame:
    """Create a DataFrame with all curated tables' columns and unique loan, account and customer IDs."""
    return spark.range(NUM_ROWS, numPartitions=8).withColumns(
        {
            **dict.fromkeys(
                ["loan_id", "account_id", "customer_id"], F.col("id").cast("string")
            ),
            **dict.fromkeys(
                ["loan_product", "customer_state_cd", "customer_industry"], F.lit("x")
            ),
            **dict.fromkeys(["origination_date", "batch_date"], F.lit(day(1))),
            "exposure_amount": F.lit(1),
        }
    )


def get_executed_plan(df: DataFrame) -> str:
    df.toArrow()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def test_lookup_against_own_aggregate_uses_skew_join(spark, like_a_cluster):
    df = create_skewed_ids(spark, "key")
    assert "skew=true" in get_executed_plan(
        lookup(df, df.groupBy("key").count(), ["key"])
    )


def create_tables_with_skewed_links(
    spark, skewed_column: str, uniform_column: str
) -> CuratedTables[DataFrame]:
    base_df = create_wide_curated_df(spark)
    links_df = create_skewed_ids(spark, skewed_column).withColumn(
        uniform_column, F.col("id").cast("string")
    )
    return CuratedTables(base_df, links_df, base_df, base_df)


def get_skew_join_keys(df: DataFrame) -> list[str]:
    return re.findall(r"skew=true\) \[(?:coalesce\()?(\w+)", get_executed_plan(df))


def test_links_with_hot_account_are_aggregated_before_join(spark, like_a_cluster):
    tables = create_tables_with_skewed_links(spark, "account_id", "loan_id")
    assert (
        build_linked_facts(tables).where(F.col("exposure").isNotNull()).count()
        == NUM_ROWS - NUM_HOT_KEY_ROWS + 1
    )
    assert (
        build_linked_sales(tables, RUN_TIME).agg(F.sum("loan_count")).first()[0]
        == NUM_ROWS
    )


def test_links_with_hot_loan_use_skew_join(spark, like_a_cluster):
    totals_df = build_linked_sales(
        create_tables_with_skewed_links(spark, "loan_id", "account_id"), RUN_TIME
    )
    assert set(get_skew_join_keys(totals_df)) == {"loan_id"}
    assert totals_df.agg(F.sum("loan_count")).first()[0] == NUM_ROWS


def create_skewed_accounts(spark) -> DataFrame:
    skewed_df = create_skewed_ids(spark, "customer_id")
    return skewed_df.select(
        F.col("id").cast("string").alias("account_id"), "customer_id"
    )


def test_joint_accounts_with_hot_customer_use_skew_join(spark, like_a_cluster):
    base_df = create_wide_curated_df(spark)
    accounts_df = create_skewed_accounts(spark)
    unmatched_owners_df = accounts_df.withColumn(
        "customer_id", F.concat(F.lit("x"), "customer_id")
    )
    totals_df = build_linked_sales(
        CuratedTables(
            base_df, base_df, accounts_df.union(unmatched_owners_df), base_df
        ),
        RUN_TIME,
    )
    assert get_skew_join_keys(totals_df) == ["customer_id"]
    assert (
        totals_df.where("industry = 'x'").first().unique_customers
        == NUM_ROWS - NUM_HOT_KEY_ROWS + 1
    )


def test_hot_customer_avoids_account_by_segment_fan_out(spark, like_a_cluster):
    n_segments = 500
    base_df = create_wide_curated_df(spark)
    customers_df = create_skewed_ids(spark, "customer_id").withColumns(
        {"customer_state_cd": F.lit("x"), "customer_industry": F.col("id") % n_segments}
    )
    tables = CuratedTables(
        base_df, base_df, create_skewed_accounts(spark), customers_df
    )
    assert (
        build_linked_facts(tables).count() == NUM_ROWS - NUM_HOT_KEY_ROWS + n_segments
    )

    other_rows_per_segment = (NUM_ROWS - NUM_HOT_KEY_ROWS) // n_segments
    hot_rows_per_segment = NUM_HOT_KEY_ROWS // n_segments
    totals_df = build_linked_sales(tables, RUN_TIME)
    assert row_multiset(
        totals_df.select("loan_count", "total_exposure", "unique_customers")
    ) == row_multiset(
        [
            (
                other_rows_per_segment + NUM_HOT_KEY_ROWS,
                other_rows_per_segment + NUM_HOT_KEY_ROWS * hot_rows_per_segment,
                other_rows_per_segment + 1,
            )
        ]
        * n_segments
    )


def test_hot_account_avoids_loan_by_owner_fan_out(spark, like_a_cluster):
    unique_id_columns = dict.fromkeys(
        ["loan_id", "customer_id"], F.col("id").cast("string")
    )
    base_df = create_wide_curated_df(spark)
    skewed_df = create_skewed_ids(spark, "account_id")
    tables = CuratedTables(
        base_df,
        skewed_df.withColumns(unique_id_columns),
        skewed_df.withColumns(unique_id_columns),
        base_df,
    )
    facts_df = build_linked_facts(tables)
    assert (
        facts_df.where(F.col("exposure").isNotNull()).count()
        == NUM_ROWS - NUM_HOT_KEY_ROWS + 1
    )
    assert facts_df.where(F.col("exposure").isNull()).count() == NUM_HOT_KEY_ROWS
    (totals,) = build_linked_sales(tables, RUN_TIME).collect()
    assert (totals.loan_count, totals.unique_customers) == (NUM_ROWS, NUM_ROWS)
    assert (totals.total_exposure, totals.avg_exposure) == (
        NUM_ROWS - NUM_HOT_KEY_ROWS + NUM_HOT_KEY_ROWS**2,
        1,
    )


def test_merge_uses_skew_join_and_shuffles_source_once(spark, like_a_cluster):
    source_df = materialize(create_wide_curated_df(spark).select("loan_id", "id"))
    plan = get_executed_plan(
        merge_upsert(
            create_skewed_ids(spark, "loan_id"), source_df, KEY_COLUMNS, ["id"]
        )
    )
    assert "skew=true" in plan
    assert "ReusedExchange" in plan


def test_latest_per_key_applies_partial_window_limit_before_shuffle(spark, small_dir):
    latest_df = latest_per_key(
        Feeds.open(spark, small_dir).rows(FACILITIES), KEY_COLUMNS
    )
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_physical_plan(latest_df)
    )


def records(spark, is_hot: bool) -> DataFrame:
    df = (
        create_skewed_ids(spark, "loan_id") if is_hot else create_wide_curated_df(spark)
    )
    delivery_columns = dict.fromkeys(["batch_date", "ingestion_ts"], F.col("id") % 100)
    return df.select("loan_id", "id").withColumns(
        {"record_id": F.col("id"), **delivery_columns}
    )


@pytest.mark.parametrize(("is_hot", "shuffles"), [(False, 1), (True, 2)])
def test_scd2_history_adds_second_shuffle_only_for_hot_key(spark, is_hot, shuffles):
    history_df = build_scd2_history(
        latest_per_period(records(spark, is_hot), KEY_COLUMNS), KEY_COLUMNS, ["id"]
    )
    assert get_physical_plan(history_df).count("Exchange") == shuffles
    assert history_df.count() == (
        NUM_ROWS - NUM_HOT_KEY_ROWS + 100 if is_hot else NUM_ROWS
    )


@pytest.mark.parametrize("is_hot", [False, True])
def test_last_load_per_key_avoids_window_for_hot_key(spark, is_hot):
    last_load_df = last_load_per_key(records(spark, is_hot), KEY_COLUMNS)
    assert ("Window" in get_physical_plan(last_load_df)) != is_hot
    expected = {(99,): NUM_HOT_KEY_ROWS // 100} if is_hot else {(0,): 1}
    assert (
        row_multiset(last_load_df.where("loan_id = '0'").select("ingestion_ts"))
        == expected
    )


def test_newest_file_uses_predicate_pushdown_and_column_pruning(
    spark, configure, small_dir
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    names_df = (
        Feeds.open(spark, small_dir).newest_file(CUSTOMERS).select("customer_name")
    )
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", get_physical_plan(names_df)
    ).groups()
    assert "EqualTo(batch_date" in pushed_filters
    assert re.findall(r"(\w+):", read_schema) == [
        "company_name",
        "batch_date",
        "ingestion_ts",
    ]


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(100, True), (99, False)])
def test_broadcasts_only_within_row_count_threshold(
    spark, like_a_cluster, max_rows, is_broadcast
):
    joined_df = spark.range(1000).join(
        broadcast_if_small(spark.range(100), max_rows), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 100


def test_upsert_does_not_rewrite_existing_files(spark, warehouse, small_dir):
    source_df = Feeds.open(spark, small_dir).rows(FACILITIES)
    facilities = facility_table(warehouse)
    facilities.upsert(source_df)
    dirs_before = set(facilities.table.folders())
    facilities.upsert(source_df.where("record_id < 10"))
    assert dirs_before < set(facilities.table.folders())


def test_sales_refresh_rewrites_only_monthly_totals(spark, warehouse, small_dir):
    feeds = Feeds.open(spark, small_dir)
    for is_first in (True, False):
        batch_feeds = feeds.where((F.col("record_id") % 2 == 0) == is_first)
        refresh_sales(warehouse, batch_feeds.loan_rows(), batch_feeds.rows(CUSTOMERS))
    table_names = ["loan_records", "customer_records", "monthly_totals"]
    assert [
        len(warehouse.table(f"sales/{n}").superseded_folders()) for n in table_names
    ] == [0, 0, 1]


@pytest.fixture
def small_tasks(configure, monkeypatch) -> int:
    """Configure too few shuffle partitions for the test data and return the target rows per task."""
    configure({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    return skew.ROWS_PER_TASK


@pytest.mark.parametrize("n_accounts", [250, 750])
def test_owner_history_partition_size_stays_bounded_as_accounts_grow(
    spark, warehouse, tmp_path, small_tasks, n_accounts
):
    initial_rows = [term_loan(n) for n in range(n_accounts)]
    owner_changes = [
        facility_row(n, on=120, customer_id="CUST-999") for n in range(n_accounts)
    ]
    data_dir = write_tables(
        tmp_path / "data", term_loan_feed=initial_rows, facility_feed=owner_changes
    )
    history_df = scd2_account_owners(spark, data_dir, warehouse.folder)
    assert_matches_sql(history_df, get_job_sql(scd2_account_owners), data_dir)
    task_file_metadata = map(
        pq.read_metadata, Path(warehouse.folder).rglob("*.parquet")
    )
    assert max(metadata.num_rows for metadata in task_file_metadata) < 2 * small_tasks


@pytest.mark.parametrize("n_facilities", [250, 750])
def test_utilization_partition_size_stays_bounded_as_facilities_grow(
    spark, tmp_path, small_tasks, n_facilities
):
    facility_rows = [facility_row(n, on=170) for n in range(n_facilities)]
    data_dir = write_tables(tmp_path, facility_feed=facility_rows)
    monthly_df = average_daily_utilization(spark, data_dir)
    assert_matches_sql(monthly_df, get_job_sql(average_daily_utilization), data_dir)
    assert (
        max(row_multiset(monthly_df.select(F.spark_partition_id())).values())
        < 2 * small_tasks
    )


def get_id_shuffle_partition_counts(df: DataFrame) -> list[int]:
    return [
        *map(
            int,
            re.findall(
                r"hashpartitioning\([^)]*\bid#[^)]* (\d+)\)", get_physical_plan(df)
            ),
        )
    ]


def test_control_totals_shuffle_once_with_enough_partitions(
    spark, tmp_path, small_tasks
):
    facility_rows = [
        facility_row(n, on=day_number)
        for n in range(2 * small_tasks)
        for day_number in (1, 2, 2)
    ]
    data_dir = write_tables(tmp_path, facility_feed=facility_rows)
    totals_df = control_totals(Feeds.open(spark, data_dir))
    assert get_id_shuffle_partition_counts(totals_df) == [6]
    assert_matches_sql(totals_df, get_job_sql(load_control_totals), data_dir)


@pytest.mark.parametrize("hot_id", ["L-A-0001", None])
def test_control_totals_pre_aggregate_hot_id(spark, tmp_path, hot_id):
    tables = generate_edge_case_tables(seed=2)
    tables["term_loan_feed"] += [
        term_loan(
            1,
            on=170 + n % 3,
            loan_id=hot_id,
            loan_amount=n % 7 or None,
            record_id=10**6 + n,
        )
        for n in range(12_000)
    ]
    data_dir = write_tables(tmp_path, **tables)
    totals_df = control_totals(Feeds.open(spark, data_dir))
    assert len(get_id_shuffle_partition_counts(totals_df)) == 2
    assert_matches_sql(totals_df, get_job_sql(load_control_totals), data_dir)


def create_feeds_with_facility_counter(
    spark, data_dir: str
) -> tuple[Feeds, Accumulator]:
    feeds = Feeds.open(spark, data_dir)
    rows_read = spark.sparkContext.accumulator(0)
    facilities_df = with_row_counter(feeds.raw(FACILITIES), rows_read)
    return (
        Feeds(
            lambda name: facilities_df if name == FACILITIES.feed else feeds.table(name)
        ),
        rows_read,
    )


def test_initial_run_reuses_delivery_counts_across_steps(spark, warehouse, awkward_dir):
    feeds, rows_read = create_feeds_with_facility_counter(spark, awkward_dir)
    DailyRun(warehouse, feeds, day(181)).run_structured()
    # Expect three scans: one to count the deliveries, one to load them and one to reconcile row counts.
    assert rows_read.value == 3 * Feeds.open(spark, awkward_dir).raw(FACILITIES).count()

    assert_matches_sql(
        warehouse.read(CONTROL_TOTALS), get_job_sql(load_control_totals), awkward_dir
    )
    baseline_warehouse = Warehouse(spark)
    for system in LOAN_SYSTEMS:
        expected_df = load_system_incrementally(
            baseline_warehouse, feeds, system, latest_per_key
        )
        assert row_multiset(warehouse.read(system.table)) == row_multiset(expected_df)
        assert (
            warehouse.table(system.table).notes()
            == baseline_warehouse.table(system.table).notes()
        )
