-- The latest record of each customer.
SELECT * FROM customer_rows
WHERE cust_code IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY cust_code ORDER BY (batch_date, ingestion_ts, record_id) DESC)
