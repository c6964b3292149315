"""Test that writes to warehouse tables are atomic."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loanloom.concurrency import run_concurrently
from loanloom.plans.layout import CURATED, SALES_VIEW, open_warehouse_with_prior_tables
from loanloom.plans.sales.monthly import monthly_loan_sales
from loanloom.sources.literal import create_local_dataframe
from loanloom.sources.scratch import materialize
from loanloom.sources.warehouse import Warehouse
from tests.support import row_multiset


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    table = warehouse.table("layer/numbers")
    assert table.read_if_exists() is None
    table.replace(spark.range(3), made_by="first")
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", F.col("id") + 10))
    table.append(spark.range(1), extended=True)

    (reopened_table,) = Warehouse(spark, warehouse.folder).tables()
    assert row_multiset(reopened_table.read()) == row_multiset(
        [(0,), (10,), (11,), (12,)]
    )
    assert reopened_table.notes() == {"made_by": "first", "extended": True}
    assert row_multiset(snapshot_df) == row_multiset(spark.range(3))
    (superseded_folder,) = warehouse.superseded_folders()
    assert all(superseded_folder in path for path in snapshot_df.inputFiles())
    assert not any(
        superseded_folder in path for path in reopened_table.read().inputFiles()
    )


@pytest.mark.parametrize("write", ["replace", "append"])
def test_partial_write_is_not_visible(spark, warehouse, write):
    table = warehouse.table("layer/numbers")
    table.replace(spark.range(3))
    failing_df = spark.range(100, numPartitions=4).where(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(PySparkException):
        getattr(table, write)(failing_df)
    assert row_multiset(table.read()) == row_multiset(spark.range(3))


def test_failed_audit_prevents_commit(spark, warehouse):
    def failing_audit(staged_df):
        raise ValueError(f"{staged_df.count()} rows are too many")

    table = warehouse.table("layer/numbers")
    with pytest.raises(ValueError, match="5 rows"):
        table.replace(spark.range(5), audit=failing_audit)
    assert table.version() == 0


def test_concurrent_write_conflict_fails_later_commit(spark, warehouse):
    table = warehouse.table("layer/numbers")
    with pytest.raises(FileExistsError):
        table.replace(spark.range(5), audit=lambda _: table.replace(spark.range(1)))
    assert table.read().count() == 1


def test_sales_view_reflects_source_table_updates(spark, small_dir, warehouse):
    monthly_loan_sales(spark, small_dir, warehouse.folder)
    view_rows = spark.table(SALES_VIEW).collect()
    sort_keys = [(row.origination_month, row.total_exposure) for row in view_rows]
    sort_keys = [pair for pair in sort_keys if None not in pair]
    assert sort_keys == sorted(sort_keys, reverse=True)

    other_session = spark.newSession()
    loan_table = open_warehouse_with_prior_tables(
        other_session, small_dir, warehouse.folder
    ).table(CURATED.loan)
    loan_table.replace(loan_table.read().where("loan_product = 'REVOLVER'"))
    for session, name in (
        (spark, SALES_VIEW),
        (other_session, f"global_temp.{SALES_VIEW}"),
    ):
        assert row_multiset(
            session.sql(f"SELECT DISTINCT loan_product FROM {name}")
        ) == row_multiset([("REVOLVER",)])


def test_publishing_sales_view_triggers_no_spark_job(spark, small_dir):
    def publish() -> None:
        spark.sparkContext.setJobGroup("publishing", "")
        monthly_loan_sales(spark, small_dir)

    run_concurrently(spark, [publish])
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("publishing")


def test_replaced_rows_are_filtered_on_read_until_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("loanloom.sources.warehouse.MAX_FOLDERS", 3)
    table, expected = warehouse.table("layer/keyed"), []
    batches = [["a", "b", "b", None], ["b", "c", None], ["c", "c"], ["a"], ["d"]]
    for batch_id, (keys, n_folders) in enumerate(
        zip(batches, [1, 2, 3, 1, 2], strict=True)
    ):
        rows = [(key, batch_id) for key in keys]
        table.replace_keys(
            create_local_dataframe(spark, rows, "key string, batch int"), ["key"]
        )
        expected = [
            row for row in expected if row[0] is None or row[0] not in keys
        ] + rows
        assert (row_multiset(table.read()), len(table.folders())) == (
            row_multiset(expected),
            n_folders,
        )
        if batch_id == 2:
            assert row_multiset(table.touched_since(2)) == row_multiset(
                [("c", 1), ("c", 2), ("c", 2)]
            )
    assert table.touched_since(3) is None


def test_materialize_writes_to_configured_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    assert row_multiset(materialize(spark.range(3))) == row_multiset(spark.range(3))
    assert list(Path(tmp_path).rglob("*.parquet"))
