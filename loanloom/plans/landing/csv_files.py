"""Ingestion and auditing of the CSV files delivered by the source systems.

The jobs read lines from the `landed_lines` table, or directly from the files if `drop_dir` is
given.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.text import ascii_lower, is_blank
from loanloom.plans.feeds import CUSTOMERS, FACILITIES, SOURCES, TERM_LOANS, Source
from loanloom.sources.csv_lines import HEADER_LINE, OK, data_lines, parse_lines
from loanloom.sources.drops import list_drops, read_drops
from loanloom.sources.raw import read_table
from loanloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def landed_lines(
    spark: SparkSession,
    data_dir: str,
    drop_dir: str | None,
    sources: Sequence[Source] = (),
) -> DataFrame:
    """Read the lines of all landed files. If `sources` is given, only their files are opened."""
    feed_filter = (
        F.col("feed").isin([s.csv_folder for s in sources]) if sources else F.lit(True)
    )
    if not drop_dir:
        return read_table(spark, data_dir, "landed_lines").where(feed_filter)
    files = list_drops(spark, drop_dir)
    unknown_count, example = (
        files.where(F.isnull("feed")).agg(F.count("*"), F.min("file_name")).first()
    )
    if unknown_count:
        logger.warning(
            "%d files, such as %s, are for no known feed and day",
            unknown_count,
            example,
        )
    return read_drops(files.where(feed_filter), drop_dir)


def lines_table(source: Source) -> str:
    """Return the name of a source's parsed-lines table, which is partitioned by `status`."""
    return f"landing/{source.csv_folder}"


def ingest_csv(lines: DataFrame, source: Source, warehouse: Warehouse) -> DataFrame:
    """Parse a source's files with its schema, writing valid and rejected rows separately."""
    parsed = parse_lines(
        data_lines(lines.where(F.col("feed") == source.csv_folder)), source.fields
    )
    values = (
        F.when(F.col("status") == OK, F.col(n)).alias(n) for n in source.fields.names
    )
    lineage_columns = ["line_id", "file_name", "line_no", "batch_date"]
    table = warehouse.table(lines_table(source))
    table.replace(
        parsed.select(*lineage_columns, "status", *values, "raw_line"),
        partition_by="status",
    )
    return table.read()


def _parse_lines_with_status(
    lines: DataFrame, source: Source, warehouse: Warehouse
) -> DataFrame:
    return ingest_csv(lines, source, warehouse).drop(
        "file_name", "line_no", "batch_date"
    )


def read_term_loan_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Parse the term loan files into typed rows, quarantining malformed lines.

    Returns each data line with its `status`, plus its raw text if parsing failed.
    """
    lines = landed_lines(spark, data_dir, drop_dir, [TERM_LOANS])
    return _parse_lines_with_status(lines, TERM_LOANS, Warehouse(spark, warehouse_dir))


def read_facility_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Parse the facility files into typed rows, quarantining malformed lines.

    Returns each data line with its `status`, plus its raw text if parsing failed.
    """
    lines = landed_lines(spark, data_dir, drop_dir, [FACILITIES])
    return _parse_lines_with_status(lines, FACILITIES, Warehouse(spark, warehouse_dir))


def read_customer_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Parse the customer files, which have padded and quoted fields, into canonical columns.

    Returns each data line with its `status`, plus its raw text if parsing failed.
    """
    lines = landed_lines(spark, data_dir, drop_dir, [CUSTOMERS])
    parsed = _parse_lines_with_status(lines, CUSTOMERS, Warehouse(spark, warehouse_dir))
    return parsed.withColumnsRenamed(dict(CUSTOMERS.mapping.renames))


def audit_landed_files(
    spark: SparkSession, data_dir: str, drop_dir: str | None = None
) -> DataFrame:
    """Report each landed file's header status and its data, blank and duplicate line counts.

    Columns are parsed by position, so a changed header is the only sign that they were reordered. A
    header is `equivalent` if it differs only in case, spaces or a byte order mark. A file whose
    path does not identify both a feed and a batch date is listed with a null feed.
    """
    headers = [(source.csv_folder, ",".join(source.fields.names)) for source in SOURCES]
    expected = F.create_map(*(F.lit(text) for pair in headers for text in pair))[
        F.col("feed")
    ]
    text = F.col("line_text")
    normalized = ascii_lower(
        F.regexp_replace(text, f"^{_BYTE_ORDER_MARK}", ""), without=" "
    )
    is_header = F.col("line_no") == HEADER_LINE
    data_text = F.when(~is_header & ~is_blank(text), text)

    header_status = (
        F.when(~F.bool_or(is_header), "missing")
        .when(F.bool_or(is_header & (text == expected)), "exact")
        .when(F.bool_or(is_header & (normalized == expected)), "equivalent")
        .otherwise("different")
    )
    return (
        landed_lines(spark, data_dir, drop_dir)
        .groupBy("feed", "file_name")
        .agg(
            header_status.alias("header_status"),
            F.count(data_text).alias("data_lines"),
            F.count_if(~is_header & is_blank(text)).alias("blank_lines"),
            (F.count(data_text) - F.count_distinct(data_text)).alias("repeated_lines"),
        )
    )
