SELECT coalesce(cust_code, customer_id) AS customer_id, company_name AS customer_name,
       sector AS industry, count(DISTINCT account_id) AS accounts,
       count(*) FILTER (source_system = 'A') AS term_loans,
       count(*) FILTER (source_system = 'B') AS facilities,
       coalesce(sum(loan_amount), 0)::DECIMAL(25, 2) AS committed,
       coalesce(sum(drawn), 0)::DECIMAL(25, 2) AS drawn, min(origination_date) AS first_origination
FROM current_customers FULL JOIN current_loans ON customer_id = cust_code
WHERE coalesce(cust_code, customer_id) IS NOT NULL
GROUP BY 1, 2, 3
