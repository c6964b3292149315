WITH loans AS (
    SELECT DISTINCT ON (feed, loan_id) * FROM accepted_loan_rows WHERE loan_id IS NOT NULL
    ORDER BY (batch_date, ingestion_ts, record_id) DESC
), owners AS (
    SELECT DISTINCT ON (account_id) account_id, customer_id AS owner_id FROM loans
    ORDER BY (batch_date, ingestion_ts) DESC, customer_id NULLS LAST
)
SELECT date_trunc('month', origination_date)::DATE AS origination_month, st AS us_region,
       sector AS industry, loan_product, count(DISTINCT loan_id) AS loan_count,
       sum(loan_amount)::DECIMAL(25, 2) AS total_exposure, avg(loan_amount) AS avg_exposure,
       count(DISTINCT cust_code) AS unique_customers, max(loans.batch_date) AS batch_date
FROM loans
LEFT JOIN owners USING (account_id)
LEFT JOIN current_customers ON cust_code = owner_id
GROUP BY ALL
