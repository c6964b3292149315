WITH loans AS (
    SELECT DISTINCT ON (loan_id) * FROM judged_loan_rows WHERE all_but_date_ok AND date_ok
    ORDER BY (batch_date, ingestion_ts, record_id) DESC
)
SELECT date_trunc('month', origination_date)::DATE AS origination_month, st AS us_region,
       sector AS industry, loan_product, count(*) AS loan_count,
       sum(loan_amount)::DECIMAL(25, 2) AS total_exposure, avg(loan_amount) AS avg_exposure,
       count(DISTINCT cust_code) AS unique_customers
FROM loans JOIN current_customers ON cust_code = customer_id
WHERE company_name || nation || st IS NOT NULL
GROUP BY ALL
