SELECT record_id, loan_id, batch_date,
       lag(origination_date) OVER loan AS old_origination_date,
       origination_date AS new_origination_date,
       lag(loan_amount) OVER loan AS old_loan_amount, loan_amount AS new_loan_amount,
       lag(interest_rate) OVER loan AS old_interest_rate, interest_rate AS new_interest_rate,
       lag(term_months) OVER loan AS old_term_months, term_months AS new_term_months
FROM (SELECT DISTINCT * FROM term_loan_feed WHERE loan_id IS NOT NULL)
WINDOW loan AS (PARTITION BY loan_id ORDER BY batch_date, ingestion_ts, record_id)
QUALIFY row_number() OVER loan > 1
    AND (old_origination_date, old_loan_amount, old_interest_rate, old_term_months)
        IS DISTINCT FROM (origination_date, loan_amount, interest_rate, term_months)
