WITH verdicts AS (
    SELECT *,
           unnest(['loan_id', 'account_id', 'customer_id', 'origination_date', 'loan_product',
                   'loan_amount', 'interest_rate', 'term_months']) AS column_name,
           unnest([id_ok, account_ok, customer_ok, date_ok, product_ok,
                   amount_ok, rate_ok, term_ok]) AS ok
    FROM judged_loan_rows
)
SELECT DISTINCT source_system, record_id, column_name,
       if(ok IS NULL, 'missing', 'invalid') AS problem, loan_id, batch_date
FROM verdicts
WHERE ok IS NOT TRUE
