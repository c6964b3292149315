WITH kept AS (
    SELECT * FROM facility_feed
    QUALIFY ingestion_ts = max(ingestion_ts) OVER (PARTITION BY batch_date)
)
SELECT batch_date, ingestion_ts, count(*) AS row_count, count(DISTINCT facility_id) AS facilities,
       sum(credit_limit)::DECIMAL(25, 2) AS total_limit,
       sum(utilized_amount)::DECIMAL(25, 2) AS total_utilized
FROM kept
GROUP BY ALL
