SELECT line_id, status, loan_id AS facility_id, account_id AS acct_id, customer_id,
       origination_date AS open_date, loan_product AS product_type, loan_amount AS credit_limit,
       utilized_amount
FROM loan_lines WHERE NOT is_term_loan AND status = 'ok'
UNION ALL BY NAME
SELECT line_id, status, line_text AS raw_line
FROM loan_lines WHERE NOT is_term_loan AND status <> 'ok'
