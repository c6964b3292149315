WITH files AS (
    SELECT batch_date, max(ingestion_ts) AS ingestion_ts,
           lead(batch_date) OVER (ORDER BY batch_date) AS next_date
    FROM customer_rows GROUP BY batch_date
), listed AS (
    SELECT batch_date, next_date, cust_code, [company_name, sector, nation, st] AS fields
    FROM daily_customers JOIN files USING (batch_date, ingestion_ts)
), pairs AS (
    SELECT batch_date, cust_code, was, fields AS became, coalesce(fields, was) AS shown
    FROM listed
    FULL JOIN (SELECT next_date AS batch_date, cust_code, fields AS was FROM listed)
        USING (batch_date, cust_code)
)
SELECT batch_date, cust_code,
       CASE WHEN was IS NULL THEN 'insert' WHEN became IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       shown[1] AS company_name, shown[2] AS sector, shown[3] AS nation, shown[4] AS st,
       CASE WHEN change_type = 'update' THEN array_to_string([
           ['company_name', 'sector', 'nation', 'st'][i]
           FOR i IN [1, 2, 3, 4] IF was[i] IS DISTINCT FROM became[i]
       ], ',') END AS changed_columns
FROM pairs
WHERE batch_date IS NOT NULL AND was IS DISTINCT FROM became
