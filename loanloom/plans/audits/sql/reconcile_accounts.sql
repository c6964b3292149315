WITH accounts AS (
    SELECT account_id FROM prior_account UNION SELECT account_id FROM prior_account_loan
), counts AS (
    SELECT account_id,
           (SELECT count(*) FROM prior_account WHERE account_id = a.account_id) AS master_rows,
           (SELECT count(*) FROM prior_account_loan WHERE account_id = a.account_id) AS link_rows,
           (SELECT count(DISTINCT loan_id)
            FROM prior_account_loan SEMI JOIN prior_loan USING (loan_id)
            WHERE account_id = a.account_id) AS loans
    FROM accounts a WHERE account_id IS NOT NULL
)
SELECT account_id,
       CASE WHEN loans > 0 THEN 'not_in_master' WHEN master_rows > 0 THEN 'no_loan'
            ELSE 'dangling' END AS problem,
       master_rows, link_rows, loans
FROM counts
WHERE master_rows = 0 OR loans = 0
