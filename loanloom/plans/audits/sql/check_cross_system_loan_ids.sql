SELECT loan_id, a.account_id AS a_account_id, b.account_id AS b_account_id,
       a.loan_amount AS a_amount, b.loan_amount AS b_amount,
       (a.customer_id = b.customer_id) IS TRUE AS same_customer
FROM current_loans a JOIN current_loans b USING (loan_id)
WHERE a.source_system = 'A' AND b.source_system = 'B'
