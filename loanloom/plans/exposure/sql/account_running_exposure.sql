SELECT account_id, row_number() OVER so_far AS loan_seq, source_system, loan_id, origination_date,
       loan_amount, coalesce(sum(loan_amount) OVER so_far, 0)::DECIMAL(25, 2) AS running_exposure,
       (origination_date - lag(origination_date) OVER so_far)::INTEGER AS days_since_previous
FROM current_loans
WHERE account_id IS NOT NULL AND origination_date IS NOT NULL
WINDOW so_far AS (PARTITION BY account_id ORDER BY origination_date, loan_id, source_system)
