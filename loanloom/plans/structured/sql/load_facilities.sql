SELECT loan_id, account_id, customer_id, origination_date, loan_product, loan_amount,
       utilized_amount, interest_rate, term_months, batch_date, ingestion_ts
FROM loaded_loan_rows WHERE source_system = 'B'
