WITH loans AS (
    SELECT 'prior_loan' AS model,
           count(*) - count(COLUMNS(* EXCLUDE (utilized_amount, interest_rate, term_months, n)))
               AS "not_null \0",
           count(DISTINCT loan_id) FILTER (n > 1) AS "unique loan_id",
           count(DISTINCT loan_product) FILTER (loan_product NOT IN ('TERM_LOAN', 'REVOLVER'))
               AS "accepted_values loan_product",
           count(*) FILTER (origination_date > DATE '2024-12-31') AS "expression origination_date",
           count(*) FILTER (exposure_amount <= 0) AS "expression exposure_amount",
           count(*) FILTER (loan_product <> if(interest_rate IS NULL, 'REVOLVER', 'TERM_LOAN'))
               AS "expression interest_rate",
           count(*) FILTER (loan_product <> if(term_months IS NULL, 'REVOLVER', 'TERM_LOAN'))
               AS "expression term_months"
    FROM (SELECT *, count(*) OVER (PARTITION BY loan_id) AS n FROM prior_loan)
), links AS (
    SELECT 'prior_account_loan' AS model, count(*) - count(COLUMNS(*)) AS "not_null \0",
           (SELECT count(account_id)
            FROM prior_account_loan ANTI JOIN prior_account USING (account_id))
               AS "relationships account_id",
           (SELECT count(loan_id) FROM prior_account_loan ANTI JOIN prior_loan USING (loan_id))
               AS "relationships loan_id"
    FROM prior_account_loan
), accounts AS (
    SELECT 'prior_account' AS model, count(*) - count(COLUMNS(* EXCLUDE n)) AS "not_null \0",
           count(DISTINCT account_id) FILTER (n > 1) AS "unique account_id",
           (SELECT count(customer_id)
            FROM prior_account ANTI JOIN prior_customer USING (customer_id))
               AS "relationships customer_id"
    FROM (SELECT *, count(*) OVER (PARTITION BY account_id) AS n FROM prior_account)
), customers AS (
    SELECT 'prior_customer' AS model, count(*) - count(COLUMNS(* EXCLUDE n)) AS "not_null \0",
           count(DISTINCT customer_id) FILTER (n > 1) AS "unique customer_id"
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS n FROM prior_customer)
), counts AS (
    FROM loans UNION ALL BY NAME FROM links
    UNION ALL BY NAME FROM accounts UNION ALL BY NAME FROM customers
)
SELECT model, split_part(label, ' ', 1) AS test, split_part(label, ' ', 2) AS column_name,
       if(column_name IN ('customer_industry', 'customer_state_cd', 'customer_state_name',
                          'customer_country_name'), 'warn', 'error') AS severity,
       failures, if(failures = 0, 'pass', severity) AS status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE model) INTO NAME label VALUE failures)
