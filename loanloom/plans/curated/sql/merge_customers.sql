WITH source AS (
    SELECT COLUMNS('^customer_'), TIMESTAMP '2025-07-01 12:00:00' AS ingestion_ts
    FROM named_customer_rows
    WHERE in_newest_file
    QUALIFY customer_id IS NULL
         OR 1 = row_number() OVER (PARTITION BY customer_id ORDER BY record_id DESC)
)
SELECT * FROM prior_customer ANTI JOIN source USING (customer_id)
UNION ALL
SELECT source.* FROM source LEFT JOIN prior_customer USING (customer_id)
