-- Each loan delivery with the greatest business day that its feed had delivered before it.
WITH deliveries AS (SELECT DISTINCT feed, batch_date, ingestion_ts FROM loan_rows)
SELECT d.feed, d.batch_date, d.ingestion_ts, max(e.batch_date) AS watermark
FROM deliveries d
LEFT JOIN deliveries e ON e.feed = d.feed AND e.ingestion_ts < d.ingestion_ts
GROUP BY ALL
