WITH amounts AS (
    SELECT date_trunc('month', origination_date)::DATE AS origination_month, loan_product,
           1 AS loan_row, exposure_amount AS in_table
    FROM prior_loan
    UNION ALL BY NAME
    SELECT origination_month, loan_product, exposure_amount AS in_view, holder FROM prior_facts
)
SELECT origination_month, loan_product, count(loan_row) AS loan_rows,
       coalesce(sum(in_table), 0)::DECIMAL(25, 2) AS loan_exposure,
       coalesce(sum(in_view), 0)::DECIMAL(25, 2) AS view_exposure,
       (view_exposure - loan_exposure)::DECIMAL(25, 2) AS overstated,
       coalesce(sum(in_view) FILTER (holder IS NULL), 0)::DECIMAL(25, 2) AS unassigned_exposure
FROM amounts
GROUP BY origination_month, loan_product
