"""The run log, which records the status of each stage: started, succeeded, failed or skipped.

Each entry is a separate JSON file written without a Spark job, so a failure can be recorded
even when the cluster can no longer run tasks.
"""

import datetime as dt
import json
import logging
import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.sources import files
from loanloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STARTED = "started"
SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"

# Stage name used for entries that describe the run as a whole.
RUN_LEVEL_STAGE = "run"

_FOLDER = "run_log"
_SCHEMA = (
    "run_date date, attempt int, entry int, stage string, status string, detail string, "
    "logged_at timestamp"
)


def read_run_log(warehouse: Warehouse, run_date: dt.date | None = None) -> DataFrame:
    """Read the log entries of all runs, or only those for `run_date` if given."""
    log_dir = warehouse.path(_FOLDER, str(run_date or ""))
    return warehouse.spark.read.schema(_SCHEMA).json(log_dir, recursiveFileLookup=True)


class RunLog:
    """Log writer for a new attempt of a business day's run."""

    def __init__(self, warehouse: Warehouse, run_date: dt.date):
        self._warehouse = warehouse
        self._run_date = run_date
        self._folder = warehouse.path(_FOLDER, str(run_date))
        self._entries = 0
        last_entry_path = files.find_last_matching_path(
            warehouse.spark, posixpath.join(self._folder, "[0-9]*.json")
        )
        self.attempt = (
            int(posixpath.basename(last_entry_path).split("-")[0]) + 1
            if last_entry_path
            else 1
        )

    def record(self, stage: str, status: str, detail: str | None = None) -> None:
        """Append an entry to the run log."""
        message = f"{status} ({detail})" if detail else status
        logger.info("%s %s: %s", self._run_date, stage, message)
        self._entries += 1
        entry = {
            "run_date": str(self._run_date),
            "attempt": self.attempt,
            "entry": self._entries,
            "stage": stage,
            "status": status,
            "detail": detail,
            "logged_at": dt.datetime.now(dt.UTC).isoformat(),
        }
        path = posixpath.join(
            self._folder, f"{self.attempt:06d}-{self._entries:03d}.json"
        )
        files.write_text_atomically(self._warehouse.spark, path, json.dumps(entry))

    def stages_of_stopped_attempt(self) -> set[str]:
        """Return the stages the previous attempt completed, or an empty set if it finished the run."""
        entries = read_run_log(self._warehouse, self._run_date)
        previous_entries = entries.where(F.col("attempt") == self.attempt - 1).collect()
        completed_stages = {
            entry.stage for entry in previous_entries if entry.status == SUCCESS
        }
        return set() if RUN_LEVEL_STAGE in completed_stages else completed_stages
