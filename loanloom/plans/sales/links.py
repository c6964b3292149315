"""Join curated loans to their customers through the link and account tables.

Key uniqueness is not enforced, and every match counts. Three plain joins would fan out on any key
that is duplicated on both sides. Instead, loans are pre-aggregated by account and then by customer
before the next join, so such a key fans out only by its months, products and segments. Only loans
with multiple links and accounts with multiple owners are joined individually. The queries are
written in SQL so that they can be used in a view definition.
"""

import datetime as dt

from pyspark.sql import DataFrame

from loanloom.plans.layout import CuratedTables

# A null-safe join (<=>) gets its own shuffles, which lets Spark split a skewed key on either side.
_FACTS_SQL = """
WITH loans AS (
    SELECT loan_id, trunc(origination_date, 'month') AS origination_month, loan_product,
           sum(exposure_amount) AS exposure, count(exposure_amount) AS amounts,
           max(batch_date) AS batch_date
    FROM {loan}
    GROUP BY ALL
),
link AS (SELECT loan_id, account_id FROM {account_loan}),
link_counts AS (
    SELECT loan_id, count(*) AS links, min(account_id) AS account_id FROM link GROUP BY loan_id
),
-- An account's loans by month and product. Only a loan with several links keeps its id.
bundles AS (
    SELECT account_id, origination_month, loan_product, NULL AS shared_loan,
           count(loan_id) AS own_loans, sum(exposure) AS exposure, sum(amounts) AS amounts,
           max(batch_date) AS batch_date
    FROM loans
    LEFT JOIN link_counts USING (loan_id)
    WHERE coalesce(links, 0) <= 1
    GROUP BY account_id, origination_month, loan_product
    UNION ALL
    SELECT link.account_id, origination_month, loan_product, link.loan_id, 0, exposure, amounts,
           loans.batch_date
    FROM loans
    JOIN link_counts USING (loan_id)
    JOIN link ON link.loan_id <=> loans.loan_id
    WHERE links > 1
),
accounts AS (SELECT account_id, customer_id FROM {account} WHERE account_id IS NOT NULL),
owners AS (
    SELECT account_id, count(*) AS listings, min(customer_id) AS customer_id,
           count(customer_id) > 0
               AND (count(customer_id) < count(*) OR min(customer_id) < max(customer_id)) AS joint
    FROM accounts
    GROUP BY account_id
),
-- A customer's loans in the accounts that have no other owner. Unlisted accounts have the null one.
holdings AS (
    SELECT customer_id, origination_month, loan_product, shared_loan, sum(own_loans) AS own_loans,
           sum(exposure * coalesce(listings, 1)) AS exposure,
           sum(amounts * coalesce(listings, 1)) AS amounts, max(batch_date) AS batch_date
    FROM bundles
    LEFT JOIN owners ON owners.account_id <=> bundles.account_id
    WHERE joint IS NOT TRUE
    GROUP BY ALL
),
customers AS (
    SELECT customer_id AS customer, customer_state_cd AS us_region, customer_industry AS industry,
           count(*) AS copies
    FROM {customer}
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
),
-- For each joint account and segment, a row that says how often its loans count there, and a row
-- that adds nothing for each of its customers.
shares AS (
    SELECT account_id, us_region, industry, customer, grouping(customer) = 1 AS counts,
           sum(coalesce(copies, 1)) AS copies, count_if(copies IS NULL) AS unlisted
    FROM accounts
    SEMI JOIN owners ON owners.account_id <=> accounts.account_id AND joint
    LEFT JOIN customers ON customer <=> customer_id
    GROUP BY account_id, us_region, industry, ROLLUP (customer)
),
-- No fact names both a shared loan and a customer, so one grouping can count each of them once.
facts AS (
    SELECT origination_month, us_region, industry, loan_product, customer,
           if(counts, shared_loan, NULL) AS shared_loan, if(counts, own_loans, 0) AS own_loans,
           if(counts, exposure * copies, NULL)::DECIMAL(25, 2) AS exposure,
           if(counts, exposure * unlisted, NULL)::DECIMAL(25, 2) AS unassigned,
           if(counts, amounts * copies, 0) AS amounts, batch_date
    FROM (
        SELECT bundles.* EXCEPT (account_id), shares.* EXCEPT (account_id)
        FROM bundles
        JOIN shares ON shares.account_id <=> bundles.account_id
        UNION ALL
        SELECT holdings.* EXCEPT (customer_id), us_region, industry,
               if(counts AND shared_loan IS NOT NULL, NULL, customer), counts, coalesce(copies, 1),
               if(copies IS NULL, 1, 0)
        FROM holdings
        LEFT JOIN customers ON customer <=> customer_id
        LATERAL VIEW explode(if(shared_loan IS NULL, array(true), array(true, false))) AS counts
    )
)
"""

_SALES_SQL = """
SELECT origination_month, us_region, industry, loan_product,
       sum(own_loans) + count(shared_loan) AS loan_count,
       sum(exposure)::DECIMAL(25, 2) AS total_exposure,
       try_divide(sum(exposure)::DOUBLE, sum(amounts)) AS avg_exposure,
       count(customer) AS unique_customers, max(batch_date) AS batch_date,
       TIMESTAMP_NTZ '{run_time}' AS ingestion_ts
FROM (
    SELECT origination_month, us_region, industry, loan_product, shared_loan, customer,
           sum(own_loans) AS own_loans, sum(exposure) AS exposure, sum(amounts) AS amounts,
           max(batch_date) AS batch_date
    FROM facts
    GROUP BY ALL
)
GROUP BY origination_month, us_region, industry, loan_product
"""


def build_sales_sql(run_time: dt.datetime) -> str:
    """Return the monthly view's SQL, with a table placeholder for each `CuratedTables` field."""
    return _FACTS_SQL + _SALES_SQL.format(run_time=run_time)


def build_linked_sales(
    tables: CuratedTables[DataFrame], run_time: dt.datetime
) -> DataFrame:
    """Run the monthly view's query against the given tables."""
    return tables.loan.sparkSession.sql(build_sales_sql(run_time), **tables._asdict())


def build_linked_facts(tables: CuratedTables[DataFrame]) -> DataFrame:
    """Build facts that attribute each loan to the owner of every linked account.

    `unassigned` is the portion of a fact's exposure that has no matching customer.
    """
    return tables.loan.sparkSession.sql(
        f"{_FACTS_SQL} SELECT * FROM facts", **tables._asdict()
    )
