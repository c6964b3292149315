-- Current loans with the state and industry of the customer that they name.
SELECT date_trunc('month', origination_date)::DATE AS origination_month, st AS us_region,
       sector AS industry, loan_product, loan_id, loan_amount, cust_code
FROM current_loans
LEFT JOIN current_customers ON cust_code = customer_id
