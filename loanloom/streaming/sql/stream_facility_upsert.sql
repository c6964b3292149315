SELECT loan_id, account_id, customer_id, origination_date, loan_product, loan_amount,
       utilized_amount, batch_date, ingestion_ts
FROM current_loans WHERE source_system = 'B'
