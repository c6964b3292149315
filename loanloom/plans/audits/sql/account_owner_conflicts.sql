WITH owned AS (
    SELECT loan.*, latest.customer_id AS owner_id,
           loan.customer_id IS NOT NULL AND loan.customer_id IS DISTINCT FROM owner_id AS is_other
    FROM current_loans loan JOIN current_owners latest USING (account_id)
)
SELECT account_id, owner_id, count(DISTINCT customer_id) AS customers, count(*) AS loans,
       count(*) FILTER (is_other) AS other_loans,
       coalesce(sum(loan_amount) FILTER (is_other), 0)::DECIMAL(25, 2) AS other_exposure
FROM owned
GROUP BY ALL
HAVING customers > 1
