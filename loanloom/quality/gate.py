"""Quality gates: run a suite, store its results, and abort the run if an error-level test fails."""

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanloom.quality.evaluate import count_failures
from loanloom.quality.rules import ERROR, PASS, Rule, Suite
from loanloom.sources.literal import create_local_dataframe
from loanloom.sources.warehouse import Table

logger = logging.getLogger(__name__)

_RESULT_SCHEMA = (
    "model string, test string, column_name string, severity string, failures bigint, "
    "status string, gate_passed boolean, run_date date"
)


class Result(NamedTuple):
    """The result of evaluating one rule."""

    model: str
    test: str
    column_name: str
    severity: str
    failures: int
    status: str


class GateBlocked(RuntimeError):
    """Raised when error-level tests fail, to stop downstream builds on the tested tables."""

    def __init__(self, errors: Sequence[Result]):
        self.errors = errors
        causes = (f"{e.model}.{e.column_name} {e.test} ({e.failures})" for e in errors)
        super().__init__(f"gate blocked by {', '.join(causes)}")


def build_result(model: str, rule: Rule, failures: int) -> Result:
    """Build a rule's result. Any failure sets the status to the rule's severity."""
    status = rule.severity if failures else PASS
    return Result(model, rule.test, rule.column, rule.severity, failures, status)


def run_suite(tables: Mapping[str, DataFrame], suite: Suite) -> list[Result]:
    """Evaluate the suite and return one result per rule."""
    return [build_result(*count) for count in count_failures(tables, suite)]


def filter_errors(results: Sequence[Result]) -> list[Result]:
    """Return the results with status `error`, which fail the gate."""
    return [result for result in results if result.status == ERROR]


def store_results(
    results_table: Table, results_by_date: Mapping[dt.date, Sequence[Result]]
) -> None:
    """Write the results, overwriting the partitions for their run dates."""
    passed_by_date = {
        day: not filter_errors(results) for day, results in results_by_date.items()
    }
    rows = [
        (*result, passed_by_date[day], day)
        for day in results_by_date
        for result in results_by_date[day]
    ]
    coalesced_df = create_local_dataframe(
        results_table.spark, rows, _RESULT_SCHEMA
    ).coalesce(1)
    results_table.replace_partitions(coalesced_df, "run_date")


def enforce_gate(
    results: Sequence[Result], results_table: Table, run_date: dt.date, blocking: bool
) -> bool:
    """Store the results for the run date and return whether the gate passed.

    A failed gate raises `GateBlocked` if `blocking` is set, and logs a warning otherwise.
    """
    store_results(results_table, {run_date: results})
    errors = filter_errors(results)
    if errors and blocking:
        raise GateBlocked(errors)
    if errors:
        logger.warning("%s: %s", run_date, GateBlocked(errors))
    return not errors
