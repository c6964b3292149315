"""The overview of the business rules that are documented but that no gate enforces.

A rule is defined by the job that lists its breaches. The overview only counts that job's rows, so
the two cannot disagree.
"""

import datetime as dt
import inspect
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.concurrency import run_concurrently
from loanloom.plans.audits import reconciliation, source_rules
from loanloom.plans.landing.profiles import check_field_lengths
from loanloom.plans.layout import results_table
from loanloom.plans.period import RUN_DATE
from loanloom.quality.gate import Result, enforce_gate
from loanloom.quality.rules import ERROR, PASS
from loanloom.sources.warehouse import Warehouse


class BusinessRule(NamedTuple):
    """A rule about a column. `breaches` is a Spark SQL aggregate over the rows of its job."""

    name: str
    column: str
    breaches: str = "count(*)"


def _count_problems_sql(*names: str) -> str:
    return f"count_if(problem IN ({', '.join(map(repr, names))}))"


RULES_BY_JOB: dict[Callable[..., DataFrame], list[BusinessRule]] = {
    check_field_lengths: [
        BusinessRule("values_fit_their_fields", "*", "sum(too_long)")
    ],
    source_rules.check_one_term_loan_per_account: [
        BusinessRule("one_term_loan_per_account", "account_id")
    ],
    source_rules.check_utilization_present: [
        BusinessRule("utilization_given", "utilized_amount")
    ],
    source_rules.check_utilization_bounds: [
        BusinessRule("utilization_within_limit", "utilized_amount")
    ],
    source_rules.check_customer_geography: [
        BusinessRule(
            "valid_country",
            "nation",
            _count_problems_sql("missing_country", "unknown_country"),
        ),
        BusinessRule("state_given_in_us", "st", _count_problems_sql("missing_state")),
        BusinessRule("valid_state_in_us", "st", _count_problems_sql("unknown_state")),
    ],
    source_rules.check_cross_system_loan_ids: [
        BusinessRule("id_in_one_system", "loan_id")
    ],
    source_rules.check_loan_customers_exist: [
        BusinessRule("borrower_is_listed", "customer_id")
    ],
    reconciliation.reconcile_loans: [
        BusinessRule("all_loans_present", "loan_id", _count_problems_sql("missing"))
    ],
    reconciliation.reconcile_accounts: [
        BusinessRule(
            "account_has_a_loan", "account_id", _count_problems_sql("no_loan")
        ),
        BusinessRule(
            "all_accounts_present", "account_id", _count_problems_sql("not_in_master")
        ),
    ],
    reconciliation.reconcile_customers: [
        BusinessRule(
            "latest_customer_record",
            "customer_id",
            _count_problems_sql("repeated", "stale"),
        )
    ],
    reconciliation.check_link_fanout: [
        BusinessRule("link_is_unique", "account_id,loan_id", "sum(repeated_pairs)")
    ],
    reconciliation.reconcile_link_exposure: [
        BusinessRule("link_has_its_loans_exposure", "exposure_amount")
    ],
    reconciliation.reconcile_links: [
        BusinessRule(
            "all_links_present", "account_id,loan_id", _count_problems_sql("missing")
        )
    ],
}


def dq_governance_rules(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
    blocking: bool = False,
) -> DataFrame:
    """Count the breaches of the business rules that are documented but that no gate enforces.

    `listed_by` names the job that lists the rows behind each count.
    """

    def count(job: Callable[..., DataFrame]) -> list[Result]:
        inspects_tables = "warehouse_dir" in inspect.signature(job).parameters
        rows = (
            job(spark, data_dir, warehouse_dir)
            if inspects_tables
            else job(spark, data_dir)
        )
        counts = rows.agg(
            *(F.expr(rule.breaches) for rule in RULES_BY_JOB[job])
        ).first()
        return [
            Result(
                job.__name__,
                rule.name,
                rule.column,
                ERROR,
                n or 0,
                ERROR if n else PASS,
            )
            for rule, n in zip(RULES_BY_JOB[job], counts, strict=True)
        ]

    by_job = run_concurrently(spark, [partial(count, job) for job in RULES_BY_JOB])
    store = Warehouse(spark, warehouse_dir).table(results_table("governance"))
    enforce_gate(
        [result for results in by_job for result in results], store, run_date, blocking
    )
    return store.read_partitions("run_date", [run_date]).select(
        F.col("test").alias("rule"),
        F.col("model").alias("listed_by"),
        "failures",
        "status",
    )
