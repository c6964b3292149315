-- Each facility's last report of each business day, if it states the drawn amount.
SELECT * FROM facility_feed
WHERE facility_id IS NOT NULL
QUALIFY utilized_amount IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY facility_id, batch_date ORDER BY (ingestion_ts, record_id) DESC)
