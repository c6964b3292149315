WITH known AS (
    SELECT cust_code, min(ingestion_ts)::DATE AS released_date FROM customer_rows GROUP BY cust_code
), records AS (
    SELECT DISTINCT source_system, record_id, loan_id, customer_id, batch_date, ingestion_ts,
           ingestion_ts::DATE AS parked_date, released_date
    FROM loan_rows LEFT JOIN known ON cust_code = customer_id
    WHERE loan_id IS NOT NULL
), judged AS (
    SELECT *, released_date IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY source_system, loan_id, released_date IS NULL
        ORDER BY (batch_date, ingestion_ts, record_id) DESC) AS is_current
    FROM records
)
SELECT * EXCLUDE (batch_date, ingestion_ts) FROM judged
WHERE released_date IS NULL OR released_date > parked_date
