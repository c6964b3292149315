"""Export tables as CSV, with one directory per layer and table.

`<layer>/<table>/` contains only the table's current export. A new export is staged and verified
under `_drafts` before being moved into place, so a failed export leaves the current one intact. The
previous export is archived under `_replaced`. Spark ignores both directories because their names
start with `_`.
"""

import logging
import posixpath
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from loanloom.concurrency import run_concurrently
from loanloom.sources import files
from loanloom.sources.csv_lines import QUOTE_OPTIONS
from loanloom.sources.literal import create_local_dataframe

logger = logging.getLogger(__name__)

EXPORTED = "exported"
FAILED = "failed"

_REPORT_SCHEMA = (
    "layer string, table_name string, status string, row_count bigint, text_chars bigint, "
    "error string"
)

# Values may contain line breaks, so files are not splittable. Keep them small, as one task reads each.
_MAX_ROWS_PER_FILE = 2_000_000

_DIALECT = {
    **QUOTE_OPTIONS,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class ExportError(RuntimeError):
    """Raised when the exported files do not match the source tables."""


def read_export(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """Read a table's CSV export, distinguishing nulls from empty strings."""
    # Nulls are written as empty fields and empty strings as "". The reader only distinguishes them
    # if `nullValue` is something else; U+FFFF is a noncharacter that should never occur in text.
    reader = spark.read.schema(schema).options(
        **_DIALECT, multiLine=True, nullValue="\uffffnull"
    )
    return reader.csv(table_dir)


def export_table(df: DataFrame, table_dir: str) -> tuple[int, int]:
    """Export one table and return its row count and the total length of its string values.

    The export is published only if the metrics read back match those observed during the write.
    """
    spark = df.sparkSession
    layer_dir, name = posixpath.split(table_dir.rstrip("/"))
    version = f"{name}-{uuid.uuid4().hex}"
    staging_dir = posixpath.join(layer_dir, "_drafts", version)

    string_cols = [field.name for field in df.schema if field.dataType == StringType()]
    metrics = [
        F.count("*").alias("row_count"),
        F.coalesce(F.sum(F.length(F.concat_ws("", *string_cols))), F.lit(0)).alias(
            "text_chars"
        ),
    ]
    observation = Observation()
    writer = df.observe(observation, *metrics).write
    writer.options(**_DIALECT, maxRecordsPerFile=_MAX_ROWS_PER_FILE).csv(staging_dir)
    read_metrics = read_export(spark, staging_dir, df.schema).agg(*metrics).first()
    if read_metrics.asDict() != observation.get:
        raise ExportError(
            f"wrote {observation.get} but read back {read_metrics.asDict()}"
        )
    if files.exists(spark, table_dir):
        files.move(spark, table_dir, posixpath.join(layer_dir, "_replaced", version))
    files.move(spark, staging_dir, table_dir)
    return read_metrics.row_count, read_metrics.text_chars


def export_layers(
    spark: SparkSession,
    tables_by_layer: Mapping[str, Sequence[str]],
    read_table: Callable[[str], DataFrame],
    export_dir: str,
) -> DataFrame:
    """Export each layer's tables and return a status report. One failure does not stop the rest."""

    def try_export(layer: str, table: str) -> tuple:
        name = posixpath.basename(table)
        try:
            counts = export_table(
                read_table(table), posixpath.join(export_dir, layer, name)
            )
        except Exception as error:
            logger.warning("could not export %s/%s: %s", layer, name, error)
            return layer, name, FAILED, None, None, f"{type(error).__name__}: {error}"
        return layer, name, EXPORTED, *counts, None

    tasks = [
        partial(try_export, layer, name)
        for layer, names in tables_by_layer.items()
        for name in names
    ]
    return create_local_dataframe(spark, run_concurrently(spark, tasks), _REPORT_SCHEMA)
