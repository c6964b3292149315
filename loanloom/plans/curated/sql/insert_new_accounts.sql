SELECT * FROM prior_account
UNION ALL
SELECT * FROM current_owners WHERE account_id NOT IN (SELECT account_id FROM prior_account)
