WITH RECURSIVE holdings AS (
    SELECT DISTINCT customer_id, account_id, account_ok FROM judged_loan_rows WHERE customer_ok
), ties AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM holdings a JOIN holdings b USING (account_id)
    WHERE a.account_ok
), reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM holdings
    UNION
    SELECT customer_id, other FROM reach JOIN ties ON one = reached
), lent AS (
    SELECT customer_id AS reached, sum(loan_amount) AS exposure FROM current_loans GROUP BY ALL
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size,
       coalesce(sum(exposure), 0)::DECIMAL(25, 2) AS group_exposure
FROM reach LEFT JOIN lent USING (reached)
GROUP BY customer_id
