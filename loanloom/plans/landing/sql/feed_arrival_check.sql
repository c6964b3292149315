WITH days AS (
    SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS d
), expected (feed, batch_date, due) AS (
    SELECT 'term_loan_feed', d, d + TIME '22:00' FROM days
    UNION ALL SELECT 'facility_feed', d, d + TIME '23:00' FROM days
    UNION ALL SELECT 'customer_feed', d, d + TIME '22:00' FROM days WHERE d = last_day(d)
), landed AS (
    SELECT feed, batch_date, ingestion_ts FROM loan_rows
    UNION ALL SELECT 'customer_feed', batch_date, ingestion_ts FROM customer_feed
)
SELECT feed, batch_date, count(DISTINCT ingestion_ts) AS deliveries,
       count(ingestion_ts) AS row_count, min(ingestion_ts) AS first_arrival,
       CASE WHEN due IS NULL THEN 'unexpected' WHEN row_count = 0 THEN 'missing'
            WHEN first_arrival > due THEN 'late' ELSE 'on_time' END AS status
FROM expected FULL JOIN landed USING (feed, batch_date)
GROUP BY feed, batch_date, due
