-- The loan rows that get past the watermark.
SELECT * FROM judged_loan_rows
JOIN loan_deliveries USING (feed, batch_date, ingestion_ts)
WHERE watermark IS NULL OR batch_date > watermark
