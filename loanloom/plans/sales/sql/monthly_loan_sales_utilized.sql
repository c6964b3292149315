SELECT date_trunc('month', origination_date)::DATE AS origination_month, st AS us_region,
       sector AS industry, loan_product, count(DISTINCT loan_id) AS loan_count,
       sum(drawn)::DECIMAL(25, 2) AS total_exposure, avg(drawn) AS avg_exposure,
       count(DISTINCT cust_code) AS unique_customers
FROM current_loans
LEFT JOIN current_owners USING (account_id)
LEFT JOIN current_customers ON cust_code = current_owners.customer_id
GROUP BY ALL
