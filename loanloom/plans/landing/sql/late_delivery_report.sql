WITH reached AS (SELECT DISTINCT feed, loan_id, true AS was_loaded FROM accepted_loan_rows)
SELECT feed, batch_date, ingestion_ts, watermark, (watermark - batch_date)::INTEGER AS days_behind,
       count(*) AS dropped_rows, count(DISTINCT loan_id) FILTER (was_loaded IS NULL) AS lost_loans
FROM loan_rows
JOIN loan_deliveries USING (feed, batch_date, ingestion_ts)
LEFT JOIN reached USING (feed, loan_id)
WHERE batch_date <= watermark
GROUP BY ALL
