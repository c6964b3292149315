"""Data quality test suites for each warehouse layer."""

import datetime as dt
from collections.abc import Collection

from loanloom.plans.feeds import CUSTOMERS, LOAN_SYSTEMS, LoanSystem
from loanloom.plans.layout import CURATED, CuratedTables
from loanloom.quality.rules import (
    ERROR,
    WARN,
    AcceptedValues,
    Expression,
    Format,
    NotNull,
    Relationship,
    Rule,
    Suite,
    Unique,
)

# The lender's ID formats, and the allowed rates and terms for term loans.
ACCOUNT_ID_PATTERN = "ACC-[0-9]{3,}"
CUSTOMER_ID_PATTERN = "CUST-[0-9]{3,}"
MIN_RATE, MAX_RATE = 0.05, 0.25
TERMS_IN_MONTHS = (12, 24, 36, 48, 60)

# Reports cover this country's states, so its state codes must be known.
HOME_COUNTRY = "US"

# Columns that must not change after a term loan is originated.
FIXED_TERMS = ("origination_date", "loan_amount", "interest_rate", "term_months")


def _not_null_rules(*columns: str, warn: Collection[str] = ()) -> list[Rule]:
    return [
        NotNull(name, severity=WARN if name in warn else ERROR)
        for name in (*columns, *warn)
    ]


def _not_after_rule(column: str, max_date: dt.date | None) -> Rule:
    upper_bound = f"DATE '{max_date}'" if max_date else "batch_date"
    return Expression(column, f"{column} <= {upper_bound}")


def _positive_rule(column: str) -> Rule:
    return Expression(column, f"{column} > 0")


def _id_format_rule(column: str, pattern: str, exact_length: bool) -> Rule:
    return Format(column, pattern.replace(",}", "}") if exact_length else pattern)


def loan_rules(
    system: LoanSystem, as_of: dt.date | None = None, exact_id_length: bool = False
) -> list[Rule]:
    """Return the validation rules for one source system's loans.

    The origination date must not be after `as_of`, or the row's batch date if `as_of` is omitted.
    With `exact_id_length`, IDs must have exactly the minimum number of digits their format allows.
    """
    rules = [
        *_not_null_rules("loan_id", "account_id", "customer_id", "origination_date"),
        *_not_null_rules("loan_product", "loan_amount", "batch_date", "ingestion_ts"),
        Unique("loan_id"),
        _id_format_rule("loan_id", system.id_pattern, exact_id_length),
        _id_format_rule("account_id", ACCOUNT_ID_PATTERN, exact_id_length),
        _id_format_rule("customer_id", CUSTOMER_ID_PATTERN, exact_id_length),
        _not_after_rule("origination_date", as_of),
        AcceptedValues("loan_product", (system.product,)),
        _positive_rule("loan_amount"),
    ]
    if system.revolving:
        return [
            *rules,
            Expression("interest_rate", "interest_rate IS NULL"),
            Expression("term_months", "term_months IS NULL"),
        ]
    return [
        *rules,
        *_not_null_rules("interest_rate", "term_months"),
        Expression("interest_rate", f"interest_rate BETWEEN {MIN_RATE} AND {MAX_RATE}"),
        AcceptedValues("term_months", TERMS_IN_MONTHS),
    ]


def utilization_rule() -> Rule:
    """Return the rule that a facility's utilized amount is between zero and its limit."""
    return Expression("utilized_amount", "utilized_amount BETWEEN 0 AND loan_amount")


def customer_rules() -> list[Rule]:
    """Return the rules for a customer file. Industry and state are optional, so nulls only warn."""
    return [
        *_not_null_rules(
            "customer_id", "customer_name", "customer_country_cd", "ingestion_ts"
        ),
        *_not_null_rules(warn=("customer_industry", "customer_state_cd")),
        Unique("customer_id"),
    ]


def reportable_customer_rules() -> list[Rule]:
    """Return the customer rules plus a non-null state, which the monthly view's tests require."""
    return [*customer_rules(), NotNull("customer_state_cd")]


def structured_suite(
    as_of: dt.date | None = None, exact_id_length: bool = False
) -> Suite:
    """Return the structured layer's test suite: key, format and range checks."""
    loan_suite = {
        system.table: loan_rules(system, as_of, exact_id_length)
        for system in LOAN_SYSTEMS
    }
    return {**loan_suite, CUSTOMERS.table: customer_rules()}


def _product_dependent_null_rule(column: str) -> Rule:
    conditions = (
        f"loan_product = '{system.product}' AND isnull({column}) = {system.revolving}"
        for system in LOAN_SYSTEMS
    )
    return Expression(column, " OR ".join(conditions))


def curated_suite(as_of: dt.date, table_names: CuratedTables[str] = CURATED) -> Suite:
    """Return the curated layer's test suite: business rules and referential integrity checks."""
    return {
        table_names.loan: [
            *_not_null_rules(
                "loan_id", "origination_date", "loan_product", "exposure_amount"
            ),
            *_not_null_rules("batch_date", "ingestion_ts"),
            Unique("loan_id"),
            _not_after_rule("origination_date", as_of),
            AcceptedValues(
                "loan_product", tuple(system.product for system in LOAN_SYSTEMS)
            ),
            _positive_rule("exposure_amount"),
            _product_dependent_null_rule("interest_rate"),
            _product_dependent_null_rule("term_months"),
        ],
        table_names.account_loan: [
            *_not_null_rules(
                "account_id",
                "loan_id",
                "origination_date",
                "batch_date",
                "ingestion_ts",
            ),
            Relationship("account_id", table_names.account),
            Relationship("loan_id", table_names.loan),
        ],
        table_names.account: [
            *_not_null_rules("account_id", "customer_id", "batch_date", "ingestion_ts"),
            Unique("account_id"),
            Relationship("customer_id", table_names.customer),
        ],
        table_names.customer: [
            *customer_rules(),
            *_not_null_rules(warn=("customer_state_name", "customer_country_name")),
        ],
    }


def sales_rules() -> list[Rule]:
    """Return the monthly view's rules. A null region or zero customers indicates orphaned loans."""
    measures = ("loan_count", "total_exposure", "avg_exposure", "unique_customers")
    return [
        *_not_null_rules(
            "origination_month", "us_region", "loan_product", warn=("industry",)
        ),
        *_not_null_rules(*measures, "batch_date", "ingestion_ts"),
        *map(_positive_rule, measures),
    ]
