SELECT customer_id, count(*) AS loans, sum(loan_amount)::DECIMAL(25, 2) AS exposure,
       (SELECT max(batch_date) FROM customer_rows WHERE cust_code = customer_id) AS last_listed
FROM current_loans
ANTI JOIN customer_rows ON cust_code = customer_id AND in_newest_file
WHERE customer_id IS NOT NULL
GROUP BY customer_id
