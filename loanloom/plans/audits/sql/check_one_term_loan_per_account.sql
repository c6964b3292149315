SELECT account_id, loan_id, origination_date, loan_amount,
       row_number() OVER (PARTITION BY account_id ORDER BY origination_date NULLS LAST, loan_id)
           AS loan_seq,
       count(*) OVER (PARTITION BY account_id) AS loans_on_account
FROM current_loans
WHERE source_system = 'A' AND account_id IS NOT NULL
QUALIFY loans_on_account > 1
