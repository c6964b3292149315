SELECT * FROM prior_customer
UNION ALL
SELECT COLUMNS('^customer_'), TIMESTAMP '2025-07-01 12:00:00'
FROM named_customer_rows
WHERE in_newest_file AND customer_id NOT IN (SELECT customer_id FROM prior_customer)
