WITH loaded AS (
    SELECT DISTINCT ON (loan_id) * FROM accepted_loan_rows WHERE source_system = 'B'
    ORDER BY loan_id, (batch_date, ingestion_ts, record_id) DESC
)
SELECT loan_id AS facility_id, if(loaded.record_id IS NULL, 'insert', 'update') AS action,
       loaded.record_id AS old_record_id, loaded.utilized_amount AS old_utilized_amount,
       repaired.record_id, repaired.batch_date, repaired.loan_amount AS credit_limit,
       repaired.utilized_amount
FROM current_loans repaired LEFT JOIN loaded USING (loan_id)
WHERE repaired.source_system = 'B' AND repaired.record_id IS DISTINCT FROM loaded.record_id
