WITH raw AS (
    SELECT feed, batch_date, ingestion_ts, record_id, loan_id AS id,
           coalesce(loan_amount, 0) AS amount, (batch_date <= watermark) IS TRUE AS late
    FROM loan_rows JOIN loan_deliveries USING (feed, batch_date, ingestion_ts)
    UNION ALL
    SELECT 'customer_feed', batch_date, ingestion_ts, record_id, cust_code, NULL, false
    FROM customer_rows
), fates AS (
    SELECT *, CASE
        WHEN late THEN 'late'
        WHEN id IS NULL THEN 'null_id'
        WHEN 1 < row_number() OVER (
            PARTITION BY feed, batch_date, ingestion_ts, id ORDER BY record_id DESC) THEN 'repeated'
        WHEN 1 < rank() OVER (
            PARTITION BY feed, id, late ORDER BY (batch_date, ingestion_ts) DESC) THEN 'superseded'
        ELSE 'kept' END AS fate
    FROM raw
)
SELECT feed, batch_date, ingestion_ts, count(*) AS raw_rows,
       count(*) FILTER (fate = 'late') AS late_rows,
       count(*) FILTER (fate = 'null_id') AS null_id_rows,
       count(*) FILTER (fate = 'repeated') AS repeated_rows,
       count(*) FILTER (fate = 'superseded') AS superseded_rows,
       count(*) FILTER (fate = 'kept') AS kept_rows,
       sum(amount)::DECIMAL(25, 2) AS raw_amount,
       sum(amount * (fate = 'kept')::INTEGER)::DECIMAL(25, 2) AS kept_amount,
       CASE WHEN late_rows > 0 THEN 'skipped' WHEN null_id_rows + repeated_rows > 0 THEN 'failed'
            ELSE 'passed' END AS key_gate
FROM fates
GROUP BY feed, batch_date, ingestion_ts
