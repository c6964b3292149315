WITH source AS (
    SELECT loan_id, count(*) AS n, sum(loan_amount)::DECIMAL(25, 2) AS source_exposure
    FROM current_loans GROUP BY loan_id
), kept AS (
    SELECT loan_id, count(*) AS n, sum(exposure_amount)::DECIMAL(25, 2) AS stored_exposure
    FROM prior_loan WHERE loan_id IS NOT NULL GROUP BY loan_id
)
SELECT loan_id,
       CASE WHEN kept.n IS NULL THEN 'missing' WHEN source.n IS NULL THEN 'extra'
            WHEN source.n <> kept.n THEN 'row_count'
            WHEN source_exposure IS DISTINCT FROM stored_exposure THEN 'exposure' END AS problem,
       coalesce(source.n, 0) AS source_rows, coalesce(kept.n, 0) AS stored_rows,
       source_exposure, stored_exposure
FROM source FULL JOIN kept USING (loan_id)
WHERE problem IS NOT NULL
