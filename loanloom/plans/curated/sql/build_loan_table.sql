SELECT loan_id, origination_date, loan_product, loan_amount AS exposure_amount, utilized_amount,
       interest_rate, term_months, batch_date, ingestion_ts
FROM current_loans
