WITH loans AS (
    SELECT * FROM current_loans UNION ALL BY NAME SELECT * FROM current_leases
), owners AS (
    SELECT DISTINCT ON (account_id) account_id, customer_id
    FROM loans
    ORDER BY account_id, (batch_date, ingestion_ts) DESC, customer_id NULLS LAST
)
SELECT date_trunc('month', origination_date)::DATE AS origination_month, st AS us_region,
       sector AS industry, loan_product, count(DISTINCT loan_id) AS loan_count,
       sum(loan_amount)::DECIMAL(25, 2) AS total_exposure, avg(loan_amount) AS avg_exposure,
       count(DISTINCT cust_code) AS unique_customers
FROM loans
LEFT JOIN owners USING (account_id)
LEFT JOIN current_customers ON cust_code = owners.customer_id
GROUP BY ALL
