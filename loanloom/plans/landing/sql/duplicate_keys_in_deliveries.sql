WITH keyed AS (
    SELECT feed, batch_date, ingestion_ts, loan_id AS key_value, record_id,
           [account_id, customer_id, origination_date::TEXT, loan_product, loan_amount::TEXT,
            utilized_amount::TEXT, interest_rate::TEXT, term_months::TEXT] AS content
    FROM loan_rows
    UNION ALL
    SELECT 'customer_feed', batch_date, ingestion_ts, cust_code, record_id,
           [company_name, sector, nation, st]
    FROM customer_feed
)
SELECT feed, batch_date, ingestion_ts, key_value, count(*) AS row_count,
       count(DISTINCT record_id) AS records, count(DISTINCT content) AS versions
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
