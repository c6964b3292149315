WITH stored AS (
    SELECT account_id, count(*) AS copies, any_value(customer_id) AS owner_id
    FROM prior_account GROUP BY account_id
)
SELECT account_id,
       CASE WHEN copies IS NULL THEN 'missing' WHEN batch_date IS NULL THEN 'extra'
            WHEN copies > 1 THEN 'repeated'
            WHEN owner_id IS DISTINCT FROM customer_id THEN 'stale' END AS problem,
       coalesce(copies, 0) AS stored_rows
FROM current_owners FULL JOIN stored USING (account_id)
WHERE account_id IS NOT NULL AND problem IS NOT NULL
