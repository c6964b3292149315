SELECT DISTINCT ON (customer_id) * EXCLUDE (batch_date, record_id)
FROM named_customer_rows
WHERE customer_id IS NOT NULL
ORDER BY customer_id, (batch_date, ingestion_ts, record_id) DESC
