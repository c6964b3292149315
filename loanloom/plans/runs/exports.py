"""Pipeline runs that export tables as CSV."""

import datetime as dt
import posixpath
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.latest import latest_per_key
from loanloom.operators.mapping import apply_mapping, with_audit_columns
from loanloom.plans.curated.loans import ExposureBasis
from loanloom.plans.feeds import SOURCES, Feeds, Source
from loanloom.plans.landing.csv_files import ingest_csv, landed_lines, lines_table
from loanloom.plans.layout import (
    REFERENCE_TABLES,
    LAYERS,
    PRIOR_TABLES,
    PUBLISHED_SALES,
    SALES_VIEW,
)
from loanloom.plans.period import RUN_DATE, get_scheduled_run_time
from loanloom.plans.runs.daily import FullRefreshRun
from loanloom.sources.csv_export import ExportError, export_layers, read_export
from loanloom.sources.csv_lines import OK
from loanloom.sources.raw import read_table
from loanloom.sources.scratch import new_output_folder
from loanloom.sources.warehouse import Warehouse

EXPORT_REPORT = "runs/export_report"

DATA_FOLDER_LAYERS = {
    "structured_layer": (*(source.feed for source in SOURCES), *REFERENCE_TABLES),
    "curated_layer": PRIOR_TABLES,
    "view_layer": ("retired_view",),
}


@dataclass(kw_only=True)
class FileToFileRun(FullRefreshRun):
    """A full refresh that rebuilds every table from the landed `lines` and exports it as CSV."""

    lines: DataFrame
    export_dir: str

    STAGES = (
        "read_files",
        "run_structured",
        "test_structured",
        "run_curated",
        "test_curated",
        "run_views",
        "export",
    )
    GATES_RAW_KEYS = False

    def read_files(self) -> None:
        """Parse each source's files into a typed table, retaining malformed lines."""
        self.together(
            *(partial(ingest_csv, self.lines, s, self.warehouse) for s in SOURCES)
        )

    def export(self) -> str:
        """Export all layers and store the report. Raise `ExportError` if any table fails."""
        warehouse = self.warehouse
        report = export_layers(warehouse.spark, LAYERS, warehouse.read, self.export_dir)
        warehouse.table(EXPORT_REPORT).replace(report)
        exports = report.collect()
        message = ", ".join(
            f"{e.table_name}: {e.error or e.row_count}" for e in exports
        )
        if any(export.error for export in exports):
            raise ExportError(message)
        return message

    def load(self, source: Source) -> None:
        """Overwrite the source's table with the last valid line for each loan or customer."""
        valid_lines = self.warehouse.read(lines_table(source)).where(
            F.col("status") == OK
        )
        lines = with_audit_columns(valid_lines, get_scheduled_run_time(self.run_date))
        records = apply_mapping(
            lines.withColumnRenamed("line_id", "record_id"), source.mapping
        )
        latest_records = latest_per_key(records, [source.key], order=["record_id"])
        self.warehouse.table(source.table).replace(latest_records)


def csv_rebuild_and_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    export_dir: str | None = None,
    drop_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
    blocking: bool = False,
    basis: ExposureBasis = "limit",
) -> DataFrame:
    """Build and test all layers from the CSV files alone, and export all ten tables as CSV.

    Loans and customers are deduplicated by key, keeping the last line. `export_dir` defaults to
    the warehouse's `export` directory. Returns the monthly sales as read back from the exported
    files.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run = FileToFileRun(
        warehouse,
        Feeds.open(spark, data_dir),
        run_date,
        blocking,
        basis,
        lines=landed_lines(spark, data_dir, drop_dir),
        export_dir=export_dir or warehouse.path("export"),
    )
    run.execute()
    sales_dir = posixpath.join(run.export_dir, "view_layer", SALES_VIEW)
    return read_export(spark, sales_dir, warehouse.read(PUBLISHED_SALES).schema).drop(
        "ingestion_ts"
    )


def export_layers_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Export the tables in `warehouse_dir` if given, else `data_dir`, as CSV and report on each.

    Row counts are read back from the exported files. A table that cannot be exported, such as the
    retired view still listed in `DATA_FOLDER_LAYERS`, is reported as failed and blocks no others.
    """
    output_dir = export_dir or new_output_folder(spark, "export")
    if warehouse_dir:
        return export_layers(
            spark, LAYERS, Warehouse(spark, warehouse_dir).read, output_dir
        )
    return export_layers(
        spark, DATA_FOLDER_LAYERS, partial(read_table, spark, data_dir), output_dir
    )
