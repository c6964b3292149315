SELECT account_id, loan_id, origination_date, batch_date, ingestion_ts FROM current_loans
