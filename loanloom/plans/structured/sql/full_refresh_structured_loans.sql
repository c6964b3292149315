SELECT source_system, loan_id, account_id, customer_id, origination_date, loan_product, loan_amount,
       utilized_amount, interest_rate, term_months, batch_date AS source_batch_date,
       DATE '2025-06-30' AS batch_date, TIMESTAMP '2025-07-01 12:00:00' AS ingestion_ts
FROM current_loans
