WITH deciding AS (
    SELECT DISTINCT ON (account_id) account_id, customer_id AS owner_id,
           source_system AS owner_system, record_id AS owner_record_id
    FROM kept_loans
    ORDER BY (batch_date, ingestion_ts) DESC, customer_id NULLS LAST, source_system, record_id DESC
)
SELECT source_system, loan_id, kept_loans.record_id,
       date_trunc('month', origination_date)::DATE AS origination_month, loan_product, loan_amount,
       owner_id, owner_system, owner_record_id, current_customers.record_id AS customer_record_id,
       st AS us_region, sector AS industry
FROM kept_loans
LEFT JOIN deciding USING (account_id)
LEFT JOIN current_customers ON cust_code = owner_id
