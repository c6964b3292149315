SELECT account_id, customer_id, batch_date, ingestion_ts,
       bool_or(source_system = 'A') OVER (PARTITION BY account_id) AS in_system_a,
       bool_or(source_system = 'B') OVER (PARTITION BY account_id) AS in_system_b
FROM loan_rows
WHERE account_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY account_id ORDER BY (batch_date, ingestion_ts) DESC, customer_id NULLS LAST)
