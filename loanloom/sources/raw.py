"""Readers for the input tables, each stored in the data directory as `<name>.parquet`.

A table can be a single file or a directory of files. The manually maintained reference tables may
instead be `<name>.csv` with a header row.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources import files
from loanloom.sources.schemas import INPUT_TABLES

# Limits how much a stream has to reprocess if it fails while catching up on a backlog.
MAX_FILES_PER_BATCH = 10_000

_MANUALLY_MAINTAINED_TABLES = ("country_ref", "country_state_ref")


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in the data directory."""
    return posixpath.join(data_dir, f"{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table's Parquet path exists in the data directory."""
    return files.exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if name not in INPUT_TABLES:
        raise LookupError(f"there is no input table named {name}")
    schema = INPUT_TABLES[name]
    reader = spark.read.schema(schema)
    csv_path = posixpath.join(data_dir, f"{name}.csv")
    if name in _MANUALLY_MAINTAINED_TABLES and files.exists(spark, csv_path):
        return reader.csv(
            csv_path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
    return reader.parquet(table_path(data_dir, name)).select(schema.names)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream, processing each file once."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The streaming file source requires a directory or a glob, so match a single file by glob.
        path = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(INPUT_TABLES[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
