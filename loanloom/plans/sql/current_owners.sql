-- The customer of each account's most recent current loan.
SELECT DISTINCT ON (account_id) account_id, customer_id, batch_date, ingestion_ts
FROM current_loans
ORDER BY account_id, (batch_date, ingestion_ts) DESC, customer_id NULLS LAST
