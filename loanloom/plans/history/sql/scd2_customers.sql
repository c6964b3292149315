WITH starts AS (
    SELECT * FROM daily_customers
    QUALIFY [company_name, sector, nation, st] IS DISTINCT FROM
        lag([company_name, sector, nation, st]) OVER (PARTITION BY cust_code ORDER BY batch_date)
)
SELECT cust_code, (row_number() OVER by_day)::INTEGER AS version, company_name, sector, nation, st,
       batch_date AS valid_from, lead(batch_date) OVER by_day AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW by_day AS (PARTITION BY cust_code ORDER BY batch_date)
