-- The latest record of each loan of each system.
SELECT * FROM loan_rows
WHERE loan_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY source_system, loan_id ORDER BY (batch_date, ingestion_ts, record_id) DESC)
