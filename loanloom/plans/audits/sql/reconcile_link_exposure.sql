SELECT account_id, loan_id, link.exposure_amount AS link_exposure, loan_exposure,
       count(*) AS link_rows
FROM prior_link_exposure AS link
JOIN (SELECT loan_id, min(exposure_amount) AS loan_exposure FROM prior_loan GROUP BY loan_id)
    USING (loan_id)
WHERE NOT EXISTS (
    SELECT 1 FROM prior_loan AS loan
    WHERE loan.loan_id = link.loan_id
      AND loan.exposure_amount IS NOT DISTINCT FROM link.exposure_amount)
GROUP BY ALL
