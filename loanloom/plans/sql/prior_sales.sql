-- The monthly view over the tables that were taken over.
SELECT origination_month, us_region, industry, loan_product,
       count(DISTINCT loan_id) AS loan_count,
       sum(exposure_amount)::DECIMAL(25, 2) AS total_exposure, avg(exposure_amount) AS avg_exposure,
       count(DISTINCT holder) AS unique_customers, max(batch_date) AS batch_date,
       TIMESTAMP '2025-07-01 12:00:00' AS ingestion_ts
FROM prior_facts
GROUP BY origination_month, us_region, industry, loan_product
