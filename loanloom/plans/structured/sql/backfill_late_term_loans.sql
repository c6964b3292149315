WITH loaded AS (
    SELECT DISTINCT ON (feed, loan_id) feed, loan_id, record_id AS old_record_id,
           loan_amount AS old_loan_amount
    FROM accepted_loan_rows
    ORDER BY (batch_date, ingestion_ts, record_id) DESC
)
SELECT loan_id, if(old_record_id IS NULL, 'insert', 'update') AS action, old_record_id,
       old_loan_amount, record_id, batch_date, loan_amount
FROM current_loans LEFT JOIN loaded USING (feed, loan_id)
WHERE feed = 'term_loan_feed' AND record_id IS DISTINCT FROM old_record_id
