"""Explicit schemas for all inputs and canonical tables. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from loanloom.functions.money import MONEY, RATE

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
INT = IntegerType()
LONG = LongType()


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _with_landing_fields(schema: StructType) -> StructType:
    landing_schema = _columns(batch_date=DATE, ingestion_ts=TIMESTAMP, record_id=LONG)
    return StructType(schema.fields + landing_schema.fields)


# Source system schemas, with columns in file order.
TERM_LOAN_FIELDS = _columns(
    loan_id=TEXT,
    account_id=TEXT,
    customer_id=TEXT,
    origination_date=DATE,
    loan_product=TEXT,
    loan_amount=MONEY,
    interest_rate=RATE,
    term_months=INT,
)
FACILITY_FIELDS = _columns(
    facility_id=TEXT,
    acct_id=TEXT,
    customer_id=TEXT,
    open_date=DATE,
    product_type=TEXT,
    credit_limit=MONEY,
    utilized_amount=MONEY,
)
CUSTOMER_FIELDS = _columns(
    cust_code=TEXT, company_name=TEXT, sector=TEXT, nation=TEXT, st=TEXT
)
LEASE_FIELDS = _columns(
    contract_no=TEXT,
    acct_ref=TEXT,
    lessee_ref=TEXT,
    start_dt=TEXT,
    financed=TEXT,
    annual_rate=TEXT,
    tenor=TEXT,
)

# Structured layer: one canonical schema for loans from all source systems, and one for customers.
STRUCTURED_LOAN = _with_landing_fields(
    _columns(
        source_system=TEXT,
        loan_id=TEXT,
        account_id=TEXT,
        customer_id=TEXT,
        origination_date=DATE,
        loan_product=TEXT,
        loan_amount=MONEY,
        utilized_amount=MONEY,
        interest_rate=RATE,
        term_months=INT,
    )
)
STRUCTURED_CUSTOMER = _with_landing_fields(
    _columns(
        customer_id=TEXT,
        customer_name=TEXT,
        customer_industry=TEXT,
        customer_country_cd=TEXT,
        customer_state_cd=TEXT,
    )
)

# Schemas of the input tables in the data directory, keyed by table name.
INPUT_TABLES = {
    "term_loan_feed": _with_landing_fields(TERM_LOAN_FIELDS),
    "facility_feed": _with_landing_fields(FACILITY_FIELDS),
    "customer_feed": _with_landing_fields(CUSTOMER_FIELDS),
    "lease_feed": _with_landing_fields(LEASE_FIELDS),
    "landed_lines": _columns(
        line_id=LONG,
        feed=TEXT,
        file_name=TEXT,
        batch_date=DATE,
        line_no=INT,
        line_text=TEXT,
    ),
    "dropped_lines": _columns(
        line_id=LONG, path=TEXT, dropped_ts=TIMESTAMP, line_no=INT, line_text=TEXT
    ),
    "country_ref": _columns(country_cd=TEXT, country_name=TEXT),
    "country_state_ref": _columns(
        country_cd=TEXT, country_name=TEXT, state_cd=TEXT, state_name=TEXT
    ),
    "prior_loan": _columns(
        loan_id=TEXT,
        origination_date=DATE,
        loan_product=TEXT,
        exposure_amount=MONEY,
        utilized_amount=MONEY,
        interest_rate=RATE,
        term_months=INT,
        batch_date=DATE,
        ingestion_ts=TIMESTAMP,
    ),
    "prior_account_loan": _columns(
        account_id=TEXT,
        loan_id=TEXT,
        origination_date=DATE,
        batch_date=DATE,
        ingestion_ts=TIMESTAMP,
    ),
    "prior_link_exposure": _columns(
        account_id=TEXT, loan_id=TEXT, exposure_amount=MONEY
    ),
    "prior_account": _columns(
        account_id=TEXT, customer_id=TEXT, batch_date=DATE, ingestion_ts=TIMESTAMP
    ),
    "prior_customer": _columns(
        customer_id=TEXT,
        customer_name=TEXT,
        customer_industry=TEXT,
        customer_state_cd=TEXT,
        customer_state_name=TEXT,
        customer_country_cd=TEXT,
        customer_country_name=TEXT,
        ingestion_ts=TIMESTAMP,
    ),
}
