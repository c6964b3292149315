-- The latest record of each customer on each business day.
SELECT * FROM customer_rows
WHERE cust_code IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY cust_code, batch_date ORDER BY (ingestion_ts, record_id) DESC)
