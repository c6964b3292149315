SELECT account_id, loan_id, link.origination_date AS link_date, loan_date, count(*) AS link_rows
FROM prior_account_loan AS link
JOIN (SELECT loan_id, min(origination_date) AS loan_date FROM prior_loan GROUP BY loan_id)
    USING (loan_id)
WHERE NOT EXISTS (
    SELECT 1 FROM prior_loan AS loan
    WHERE loan.loan_id = link.loan_id
      AND loan.origination_date IS NOT DISTINCT FROM link.origination_date)
GROUP BY ALL
