"""Readers for the drop folder where source systems deliver their CSV files.

A file's feed and batch date are derived from its path:

    <feed>/<yyyy-MM-dd>/<any name>     daily file: the date in the path
    <feed>/<words>_<yyyy>_<MM>.csv     month to date: the modification date, clamped to that month
    <feed>/<feed>.csv                  full snapshot: the modification date

Any other file is "unplaced": its feed and batch date are null, and it is reported, not loaded.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.functions.dates import to_business_day
from loanloom.functions.parsing import parse_date
from loanloom.sources import files
from loanloom.sources.raw import MAX_FILES_PER_BATCH
from loanloom.sources.scratch import materialize

UNPLACED = "unplaced"

# Maps each subfolder of the drop folder to its feed.
FEED_FOLDERS = {
    "customers": "customers",
    "facilities": "facilities",
    "loan_sys_a": "term_loans",
    "loan_sys_b": "facilities",
    "term_loans": "term_loans",
}

# Columns that uniquely identify a drop, i.e. one version of a file.
DROP_KEY = ("feed", "file_name", "batch_date", "dropped_ts")

# Number of low-order bits of `line_id` that hold the line number within the file.
_LINE_NO_BITS = 32


def parse_drop_path(path: Column, dropped_ts: Column) -> list[Column]:
    """Derive the `DROP_KEY` columns from a file's relative path and local modification time."""

    def extract(pattern: str) -> Column:
        return F.regexp_extract(path, rf"\A{pattern}\z", 1)

    dropped_date = to_business_day(dropped_ts)
    month = extract(r"[^/]+/[A-Za-z_]+_([0-9]{4}_[0-9]{2})\.csv")
    month = parse_date(F.concat(month, F.lit("_01")), "yyyy_MM_dd")
    batch_date = F.coalesce(
        parse_date(extract("[^/]+/([^/]+)/[^/]+")),
        F.when(
            month.isNotNull(),
            F.greatest(month, F.least(dropped_date, F.last_day(month))),
        ),
        F.when(extract(r"([^/]+)/\1\.csv") != "", dropped_date),
    )
    feed_map = F.create_map(
        *(F.lit(name) for pair in FEED_FOLDERS.items() for name in pair)
    )
    feed = F.when(batch_date.isNotNull(), feed_map[F.substring_index(path, "/", 1)])
    columns = feed, path, F.when(feed.isNotNull(), batch_date), dropped_ts
    return [column.alias(name) for column, name in zip(columns, DROP_KEY, strict=True)]


def _input_file_drop_columns(spark: SparkSession, drop_dir: str) -> list[Column]:
    """Derive the `DROP_KEY` columns from the metadata of each row's input file."""
    encoded = F.substr(
        "_metadata.file_path", F.lit(len(files.qualify_path(spark, drop_dir)) + 2)
    )
    path = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return parse_drop_path(
        path, F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    )


def list_drops(spark: SparkSession, drop_dir: str) -> DataFrame:
    """List the `DROP_KEY` columns and full `path` of each non-empty file, without opening it."""
    files_df = spark.read.load(drop_dir, "binaryFile", recursiveFileLookup=True)
    return files_df.select(*_input_file_drop_columns(spark, drop_dir), "path")


def read_drops(drops: DataFrame, drop_dir: str) -> DataFrame:
    """Read the listed files into one row per line: `line_id`, `DROP_KEY`, `line_no`, `line_text`.

    Large files are split into blocks that are read in parallel. Lines are numbered within each
    block, then shifted by a per-block offset. `line_id` increases with batch date, file name and
    line number.
    """
    spark = drops.sparkSession
    # The paths come from Spark's own listing. Escape them, as the reader treats paths as globs.
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", drop.path) for drop in drops.collect()]
    reader = spark.read.schema("value string")
    text_df = (reader.text(paths) if paths else reader.text(drop_dir).limit(0)).select(
        *_input_file_drop_columns(spark, drop_dir),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )
    lines_df = materialize(
        text_df.withColumn("position", F.monotonically_increasing_id())
    )
    blocks_df = lines_df.groupBy("batch_date", "file_name", "block").agg(
        F.min("position").alias("first_position"), F.count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = blocks_df.select(
        "file_name",
        "block",
        (cumulative_lines - F.col("lines") - F.col("first_position") + 1).alias(
            "offset"
        ),
        F.dense_rank().over(Window.orderBy("batch_date", "file_name")).alias("file_no"),
    )
    line_no = F.col("position") + F.col("offset")
    return lines_df.join(materialize(offsets_df), ["file_name", "block"]).select(
        (F.shiftleft(F.col("file_no").cast("long"), _LINE_NO_BITS) + line_no).alias(
            "line_id"
        ),
        *DROP_KEY,
        line_no.cast("int").alias("line_no"),
        "line_text",
    )


def stream_drop_folder(
    spark: SparkSession, drop_dir: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream the data lines of a drop folder, processing each file path once."""
    # With quoting disabled and a delimiter that never occurs, the CSV reader returns whole lines
    # but still skips blank lines and each file's header, regardless of how the file is split.
    line_reader = spark.readStream.schema("line_text string").options(
        header=True, sep="\uffff", quote="", maxFilesPerTrigger=files_per_batch
    )
    lines_df = line_reader.csv(drop_dir, recursiveFileLookup=True)
    return lines_df.select(*_input_file_drop_columns(spark, drop_dir), "line_text")
