"""Working folders in the shared location that the cluster names in `spark.checkpoint.dir`."""

import logging
import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources import files

logger = logging.getLogger(__name__)

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanloom-"))
    return sc.getCheckpointDir()


def _generate_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under a per-application directory, which can be expired as a whole."""
    app_dir = f"loanloom-{spark.sparkContext.applicationId}"
    return posixpath.join(
        _shared_folder(spark), app_dir, f"{purpose}-{uuid.uuid4().hex}"
    )


def new_output_folder(spark: SparkSession, purpose: str) -> str:
    """Return a default output path for when none is given. It is not deleted on exit."""
    path = _generate_unique_path(spark, purpose)
    logger.info("no %s folder was given, so %s is used", purpose, path)
    return path


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that is deleted when the application exits."""
    path = _generate_unique_path(spark, purpose)
    files.make_folder(spark, path)
    files.remove_at_exit(spark, path)
    return path


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    This truncates the lineage and gives Spark accurate size statistics for join planning. The
    files survive executor loss and are deleted when the application exits.
    """
    spark = rows.sparkSession
    path = _generate_unique_path(spark, "step")
    rows.write.parquet(path, compression=compression)
    files.remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on leaving the `with` block.

    Any DataFrame derived from the result must be evaluated inside the block.
    """
    spark = rows.sparkSession
    path = _generate_unique_path(spark, "step")
    rows.write.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        files.remove(spark, path)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark session config for actions run inside the `with` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def shuffle_file_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each action's shuffle files as soon as it completes, inside the `with` block.

    Spark otherwise keeps them until garbage collection, so a job with several large steps would
    need enough disk space for all of their shuffle files at once.
    """
    return session_setting(spark, _SHUFFLE_CLEANUP_KEY, "true")
