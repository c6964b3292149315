WITH states AS (
    SELECT * FROM loan_rows, (VALUES ('old'), ('new')) AS sides (side)
    WHERE loan_id IS NOT NULL AND (side = 'old' OR batch_date <> DATE '2025-06-30')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY side, source_system, loan_id
        ORDER BY (batch_date, ingestion_ts, record_id) DESC)
), owned AS (
    SELECT *, if(account_id IS NULL, NULL, first_value(customer_id) OVER (
        PARTITION BY side, account_id
        ORDER BY (batch_date, ingestion_ts) DESC, customer_id NULLS LAST)) AS owner_id
    FROM states
)
SELECT o.source_system, o.loan_id,
       CASE WHEN n.record_id IS NULL THEN 'deleted' WHEN n.record_id <> o.record_id THEN 'restored'
            WHEN n.owner_id IS DISTINCT FROM o.owner_id THEN 'reassigned' END AS action,
       o.record_id AS old_record_id, n.record_id AS new_record_id,
       o.account_id AS old_account_id, n.account_id AS new_account_id,
       o.owner_id AS old_owner_id, n.owner_id AS new_owner_id,
       o.loan_amount AS old_loan_amount, n.loan_amount AS new_loan_amount
FROM owned o
LEFT JOIN owned n ON n.side = 'new' AND n.source_system = o.source_system AND n.loan_id = o.loan_id
WHERE o.side = 'old' AND action IS NOT NULL
