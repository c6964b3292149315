WITH source AS (
    SELECT DISTINCT ON (customer_id) * FROM named_customer_rows
    WHERE customer_id IS NOT NULL
    ORDER BY customer_id, (batch_date, ingestion_ts, record_id) DESC
), kept AS (
    SELECT DISTINCT ON (customer_id) *, count(*) OVER (PARTITION BY customer_id) AS n
    FROM prior_customer WHERE customer_id IS NOT NULL
), compared AS (
    SELECT customer_id, s.record_id, coalesce(n, 0) AS stored_rows, concat_ws(',',
        if(s.customer_name IS DISTINCT FROM k.customer_name, 'customer_name', NULL),
        if(s.customer_industry IS DISTINCT FROM k.customer_industry, 'customer_industry', NULL),
        if(s.customer_state_cd IS DISTINCT FROM k.customer_state_cd, 'customer_state_cd', NULL),
        if(s.customer_state_name IS DISTINCT FROM k.customer_state_name,
           'customer_state_name', NULL),
        if(s.customer_country_cd IS DISTINCT FROM k.customer_country_cd,
           'customer_country_cd', NULL),
        if(s.customer_country_name IS DISTINCT FROM k.customer_country_name,
           'customer_country_name', NULL)) AS differing
    FROM source AS s FULL JOIN kept AS k USING (customer_id)
)
SELECT customer_id,
       CASE WHEN stored_rows = 0 THEN 'missing' WHEN record_id IS NULL THEN 'extra'
            WHEN stored_rows > 1 THEN 'repeated' WHEN differing <> '' THEN 'stale' END AS problem,
       stored_rows, if(problem = 'stale', differing, NULL) AS stale_columns
FROM compared
WHERE problem IS NOT NULL
