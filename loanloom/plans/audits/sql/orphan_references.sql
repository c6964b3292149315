WITH orphans (child_table, column_name, missing_key, batch_date) AS (
    SELECT 'prior_account', 'customer_id', customer_id, batch_date
    FROM prior_account ANTI JOIN prior_customer USING (customer_id)
    UNION ALL
    SELECT 'prior_account_loan', 'account_id', account_id, batch_date
    FROM prior_account_loan ANTI JOIN prior_account USING (account_id)
    UNION ALL
    SELECT 'prior_account_loan', 'loan_id', loan_id, batch_date
    FROM prior_account_loan ANTI JOIN prior_loan USING (loan_id)
)
SELECT child_table, column_name, missing_key, count(*) AS child_rows,
       max(batch_date) AS last_batch_date
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY ALL
