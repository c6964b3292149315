WITH first_loans AS (
    SELECT DISTINCT ON (feed, loan_id) * FROM loan_rows
    WHERE loan_id IS NOT NULL AND batch_date <= DATE '2025-03-31'
    ORDER BY (batch_date, ingestion_ts, record_id) DESC
), runs AS (
    SELECT 1 AS run, * FROM first_loans UNION ALL SELECT 2, * FROM current_loans
), accounts AS (
    SELECT DISTINCT ON (account_id) account_id, customer_id, batch_date FROM runs
    WHERE account_id IS NOT NULL
    ORDER BY (run, batch_date, ingestion_ts) DESC, customer_id NULLS LAST
)
SELECT accounts.*, count(loan_id) AS loans,
       coalesce(sum(loan_amount), 0)::DECIMAL(25, 2) AS exposure
FROM accounts LEFT JOIN current_loans USING (account_id)
GROUP BY ALL
