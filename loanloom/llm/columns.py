"""Helpers for adding computed columns to a DataFrame while preserving its existing columns."""

import ctypes
import platform
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loanloom.llm.arrays import slices_by_size

# Bytes of text that a task processes per batch. A single longer text is processed whole.
MAX_BATCH_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any with the same names."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in fields}).drop(
        struct_col
    )


def sanitize_utf8(column: str) -> Column:
    """Replace invalid UTF-8 bytes, which Spark allows in strings, with U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def text_bytes(column: str) -> Column:
    """Return the UTF-8 bytes of the text, or empty bytes if it is null."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def document_key() -> list[Column]:
    """Return a non-null composite key that distinguishes documents with duplicate or null ids."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), F.xxhash64("text")]


def _use_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    The JVM and Python each hold several copies of a batch, which defaults to 64 MB. The setting
    cannot be restored afterwards because plans execute lazily, after the operator has returned.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, MAX_BATCH_BYTES)


def _release_freed_memory() -> None:
    """Return freed memory to the OS so that reused workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch.column(0)).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slices_by_size(sizes, MAX_BATCH_BYTES)
        )
    _release_freed_memory()


def map_arrow_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply `mapInArrow` to non-empty batches bounded by the byte size of their first column."""
    _use_small_batches(df.sparkSession)
    return df.mapInArrow(lambda batches: func(_split_batches(batches)), schema)


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    inputs: Sequence[Column],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` without a shuffle, replacing any with the same names.

    `compute` receives one Arrow array per input, the first of which must be string or binary, and
    returns one array or list per new column. Only the input columns are serialized to Python.
    """
    _use_small_batches(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_batches(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _split_batches(map(pa.RecordBatch.from_struct_array, structs)):
            results = zip(compute(*batch.columns), fields, strict=True)
            arrays = [pa.array(values, field.type) for values, field in results]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    udf = F.arrow_udf(compute_batches, result_type).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"input_{n}") for n, column in enumerate(inputs))
    )
    result_col = unused_column_name(df, "computed")
    return flatten_struct(df.withColumn(result_col, udf(input_struct)), result_col)
