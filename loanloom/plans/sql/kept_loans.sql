-- The loans that the production load keeps: the latest accepted record of each.
SELECT * FROM accepted_loan_rows
WHERE loan_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY feed, loan_id ORDER BY (batch_date, ingestion_ts, record_id) DESC)
