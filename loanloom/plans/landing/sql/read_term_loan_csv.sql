SELECT line_id, status, loan_id, account_id, customer_id, origination_date, loan_product,
       loan_amount, interest_rate, term_months
FROM loan_lines WHERE is_term_loan AND status = 'ok'
UNION ALL BY NAME
SELECT line_id, status, line_text AS raw_line
FROM loan_lines WHERE is_term_loan AND status <> 'ok'
