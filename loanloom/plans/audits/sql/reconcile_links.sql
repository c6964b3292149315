WITH pairs AS (
    SELECT account_id, loan_id, true AS is_source FROM current_loans
    UNION ALL
    SELECT account_id, loan_id, false FROM prior_account_loan
)
SELECT account_id, loan_id, count(*) FILTER (is_source) AS source_rows,
       count(*) FILTER (NOT is_source) AS stored_rows,
       if(source_rows > stored_rows, 'missing', 'extra') AS problem
FROM pairs
GROUP BY account_id, loan_id
HAVING source_rows <> stored_rows
