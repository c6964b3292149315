-- The rows that successive watermark loads leave in the structured tables.
SELECT * FROM accepted_loan_rows
QUALIFY loan_id IS NULL OR ingestion_ts = max(ingestion_ts) OVER (PARTITION BY feed, loan_id)
