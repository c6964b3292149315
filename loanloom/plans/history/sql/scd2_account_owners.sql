WITH daily_owners AS (
    SELECT DISTINCT ON (account_id, batch_date) account_id, batch_date, customer_id
    FROM loan_rows WHERE account_id IS NOT NULL AND customer_id IS NOT NULL
    ORDER BY account_id, batch_date, ingestion_ts DESC, customer_id
), starts AS (
    SELECT * FROM daily_owners
    QUALIFY customer_id
        IS DISTINCT FROM lag(customer_id) OVER (PARTITION BY account_id ORDER BY batch_date)
)
SELECT account_id, batch_date AS valid_from,
       lead(batch_date) OVER (PARTITION BY account_id ORDER BY batch_date) AS valid_to,
       customer_id, valid_to IS NULL AS is_current
FROM starts
