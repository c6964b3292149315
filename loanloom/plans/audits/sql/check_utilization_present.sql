SELECT loan_id AS facility_id, account_id AS acct_id, loan_amount AS credit_limit, batch_date
FROM current_loans
WHERE source_system = 'B' AND utilized_amount IS NULL
