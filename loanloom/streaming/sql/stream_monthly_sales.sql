SELECT origination_month, us_region, industry, loan_product, count(DISTINCT loan_id) AS loan_count,
       sum(loan_amount)::DECIMAL(25, 2) AS total_exposure, avg(loan_amount) AS avg_exposure,
       count(DISTINCT cust_code) AS unique_customers
FROM borrower_facts
GROUP BY ALL
