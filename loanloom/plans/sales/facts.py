"""Sales facts: loans enriched with the segment (state and industry) of their attributed customer.

A loan can be attributed to its borrower, to the owner of the account it references, or to the
owners of its linked accounts (see `links`). All variants are aggregated in the same way.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.dates import month_start
from loanloom.operators.joins import lookup

SEGMENT_COLUMNS = ("us_region", "industry")
GROUP = ("origination_month", *SEGMENT_COLUMNS, "loan_product")


def get_customer_segments(customers: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each customer's state and industry.

    `customer` is a copy of the join key, so it is null for unmatched rows after a left join.
    """
    return customers.select(
        "customer_id",
        F.col("customer_id").alias("customer"),
        F.col("customer_state_cd").alias("us_region"),
        F.col("customer_industry").alias("industry"),
        *extra_columns,
    )


def with_sales_columns(loans: DataFrame, amount_column: str) -> DataFrame:
    """Add the origination month, the exposure and `amounts`, a 1/0 flag for non-null exposure."""
    return loans.withColumns(
        {
            "origination_month": month_start("origination_date"),
            "exposure": F.col(amount_column),
            "amounts": F.col(amount_column).isNotNull().cast("long"),
        }
    )


def build_borrower_facts(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Build facts that attribute each structured loan to its own `customer_id`."""
    return lookup(
        with_sales_columns(loans, "loan_amount"),
        get_customer_segments(customers),
        ["customer_id"],
    )


def build_owner_facts(
    loans: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build facts that attribute each curated loan to the owner of the account it references."""
    owners = lookup(accounts, get_customer_segments(customers), ["customer_id"])
    return lookup(
        with_sales_columns(loans, "exposure_amount"),
        owners.select("account_id", "customer", *SEGMENT_COLUMNS),
        ["account_id"],
    )
