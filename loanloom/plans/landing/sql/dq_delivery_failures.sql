WITH checks AS (
    SELECT feed, batch_date, ingestion_ts,
           COLUMNS([
               'loan_id', 'account_id', 'customer_id', 'origination_date', 'loan_product',
               'loan_amount'
           ]) IS NULL AS "not_null \0 error",
           source_system = 'A' AND interest_rate IS NULL AS "not_null interest_rate error",
           source_system = 'A' AND term_months IS NULL AS "not_null term_months error",
           NOT id_ok AS "expression loan_id error",
           NOT account_ok AS "expression account_id error",
           NOT customer_ok AS "expression customer_id error",
           origination_date > batch_date AS "expression origination_date error",
           NOT amount_ok AS "expression loan_amount error",
           NOT rate_ok AS "expression interest_rate error",
           NOT product_ok AS "accepted_values loan_product error",
           NOT term_ok AS "accepted_values term_months error"
    FROM judged_loan_rows
    UNION ALL BY NAME
    SELECT 'customer_feed' AS feed, batch_date, ingestion_ts,
           cust_code IS NULL AS "not_null customer_id error",
           company_name IS NULL AS "not_null customer_name error",
           nation IS NULL AS "not_null customer_country_cd error",
           sector IS NULL AS "not_null customer_industry warn",
           st IS NULL AS "not_null customer_state_cd warn"
    FROM customer_rows
)
SELECT feed, batch_date, ingestion_ts, split_part(label, ' ', 1) AS test,
       split_part(label, ' ', 2) AS column_name, split_part(label, ' ', 3) AS severity,
       count(*) AS failing_rows
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (feed, batch_date, ingestion_ts))
      INTO NAME label VALUE fails)
WHERE fails
GROUP BY ALL
