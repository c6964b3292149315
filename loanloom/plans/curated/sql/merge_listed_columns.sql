WITH source AS (
    SELECT loan_id, utilized_amount, batch_date, ingestion_ts
    FROM current_loans WHERE source_system = 'B'
)
SELECT * FROM prior_loan ANTI JOIN source USING (loan_id)
UNION ALL BY NAME
SELECT source.*, origination_date, loan_product, exposure_amount, interest_rate, term_months
FROM source LEFT JOIN prior_loan USING (loan_id)
