"""Binary file I/O for Spark tasks, in a folder shared by all executors."""

import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BUFFER_BYTES = 1024 * 1024


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style path, which is not percent-encoded, to an Arrow filesystem and path."""
    if not urlsplit(path).scheme:
        return pyarrow.fs.LocalFileSystem(), posixpath.abspath(path)
    return pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )


def create_folder(folder: str) -> None:
    """Create an output folder. It must be empty, or existing files would be read with new ones."""
    fs, fs_path = _resolve_filesystem(folder)
    fs.create_dir(fs_path)
    if fs.get_file_info(pyarrow.fs.FileSelector(fs_path)):
        raise FileExistsError(f"{folder} is not empty")


def open_file(path: str) -> BinaryIO:
    """Open a file for random-access reads."""
    fs, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it to `name` once it is complete.

    A failed task leaves at most a hidden temporary file, and its retry writes to the same name.
    """
    fs, fs_path = _resolve_filesystem(folder)
    temp_path = posixpath.join(fs_path, f".{uuid.uuid4().hex}")
    with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    fs.move(temp_path, posixpath.join(fs_path, name))


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List the `path`, `file` name and `length` of non-empty files in `folder` matching a glob."""
    files_df = spark.read.load(folder, "binaryFile", pathGlobFilter=pattern)
    return files_df.select(
        "path", F.substring_index("path", "/", -1).alias("file"), "length"
    )
