WITH borrowers AS (
    SELECT sector AS industry, customer_id, sum(loan_amount)::DECIMAL(25, 2) AS exposure
    FROM current_loans LEFT JOIN current_customers ON cust_code = customer_id
    WHERE customer_id IS NOT NULL AND loan_amount > 0
    GROUP BY ALL
)
SELECT industry,
       (row_number() OVER (PARTITION BY industry ORDER BY exposure DESC, customer_id))::INTEGER
           AS borrower_rank,
       customer_id, exposure,
       exposure::DOUBLE / (sum(exposure) OVER (PARTITION BY industry))::DOUBLE AS share
FROM borrowers
QUALIFY borrower_rank <= 10
