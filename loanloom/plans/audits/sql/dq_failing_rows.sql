WITH loans AS (
    SELECT 'curated/loan' AS model, loan_id AS row_key,
           COLUMNS(* EXCLUDE (utilized_amount, interest_rate, term_months, n)) IS NULL
               AS "not_null \0",
           loan_id IS NOT NULL AND n > 1 AS "unique loan_id",
           loan_product NOT IN ('TERM_LOAN', 'REVOLVER') AS "accepted_values loan_product",
           origination_date > DATE '2024-12-31' AS "expression origination_date",
           exposure_amount <= 0 AS "expression exposure_amount",
           loan_product <> if(interest_rate IS NULL, 'REVOLVER', 'TERM_LOAN')
               AS "expression interest_rate",
           loan_product <> if(term_months IS NULL, 'REVOLVER', 'TERM_LOAN')
               AS "expression term_months"
    FROM (SELECT *, count(*) OVER (PARTITION BY loan_id) AS n FROM prior_loan)
), links AS (
    SELECT 'curated/account_loan' AS model, loan_id AS row_key,
           COLUMNS(*) IS NULL AS "not_null \0",
           account_id IS NOT NULL
               AND (account_id IN (SELECT account_id FROM prior_account)) IS NOT TRUE
               AS "relationships account_id",
           loan_id IS NOT NULL AND (loan_id IN (SELECT loan_id FROM prior_loan)) IS NOT TRUE
               AS "relationships loan_id"
    FROM prior_account_loan
), accounts AS (
    SELECT 'curated/account' AS model, account_id AS row_key,
           COLUMNS(* EXCLUDE n) IS NULL AS "not_null \0",
           account_id IS NOT NULL AND n > 1 AS "unique account_id",
           customer_id IS NOT NULL
               AND (customer_id IN (SELECT customer_id FROM prior_customer)) IS NOT TRUE
               AS "relationships customer_id"
    FROM (SELECT *, count(*) OVER (PARTITION BY account_id) AS n FROM prior_account)
), customers AS (
    SELECT 'curated/customer' AS model, customer_id AS row_key,
           COLUMNS(* EXCLUDE n) IS NULL AS "not_null \0",
           customer_id IS NOT NULL AND n > 1 AS "unique customer_id"
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS n FROM prior_customer)
), verdicts AS (
    FROM loans UNION ALL BY NAME FROM links
    UNION ALL BY NAME FROM accounts UNION ALL BY NAME FROM customers
)
SELECT model, split_part(label, ' ', 1) AS test, split_part(label, ' ', 2) AS column_name,
       if(column_name IN ('customer_industry', 'customer_state_cd', 'customer_state_name',
                          'customer_country_name'), 'warn', 'error') AS severity,
       row_key, count(*) AS row_count
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (model, row_key)) INTO NAME label VALUE fails)
WHERE fails
GROUP BY ALL
