WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY loan_id, account_id) AS copies FROM prior_account_loan
), amounts AS (
    SELECT loan_id, sum(exposure_amount) AS exposure FROM prior_loan GROUP BY loan_id
)
SELECT loan_id, count(*) AS link_rows, count(DISTINCT account_id) AS accounts,
       count(DISTINCT account_id) FILTER (copies > 1) AS repeated_pairs,
       ((link_rows - 1) * exposure)::DECIMAL(25, 2) AS overstated_exposure
FROM links LEFT JOIN amounts USING (loan_id)
WHERE loan_id IS NOT NULL
GROUP BY loan_id, exposure
HAVING link_rows > 1
