SELECT * FROM prior_account ANTI JOIN current_owners USING (account_id)
UNION ALL
SELECT current_owners.* FROM current_owners LEFT JOIN prior_account USING (account_id)
