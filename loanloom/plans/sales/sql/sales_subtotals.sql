SELECT (4 - bit_count(grouping(origination_month, us_region, industry, loan_product)))::INTEGER
           AS depth,
       origination_month, us_region, industry, loan_product, count(DISTINCT loan_id) AS loan_count,
       sum(loan_amount)::DECIMAL(25, 2) AS total_exposure,
       count(DISTINCT cust_code) AS unique_customers
FROM borrower_facts
GROUP BY ROLLUP (origination_month, us_region, industry, loan_product)
