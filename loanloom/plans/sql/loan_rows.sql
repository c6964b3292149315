-- All rows of both loan feeds under canonical names.
SELECT 'A' AS source_system, 'term_loan_feed' AS feed, record_id, loan_id, account_id, customer_id,
       origination_date, loan_product, loan_amount, NULL::DECIMAL(15, 2) AS utilized_amount,
       interest_rate, term_months, batch_date, ingestion_ts, loan_amount AS drawn
FROM term_loan_feed
UNION ALL
SELECT 'B', 'facility_feed', record_id, facility_id, acct_id, customer_id,
       open_date, product_type, credit_limit, utilized_amount,
       NULL, NULL, batch_date, ingestion_ts, utilized_amount
FROM facility_feed
