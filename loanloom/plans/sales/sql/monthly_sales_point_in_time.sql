WITH dated AS (
    SELECT *, (
        SELECT coalesce(max(c.batch_date) FILTER (c.batch_date <= loan.origination_date),
                        min(c.batch_date))
        FROM daily_customers c WHERE c.cust_code = loan.customer_id
    ) AS record_date
    FROM current_loans loan
)
SELECT date_trunc('month', origination_date)::DATE AS origination_month, st AS us_region,
       sector AS industry, loan_product, count(DISTINCT loan_id) AS loan_count,
       sum(loan_amount)::DECIMAL(25, 2) AS total_exposure, avg(loan_amount) AS avg_exposure,
       count(DISTINCT cust_code) AS unique_customers
FROM dated
LEFT JOIN daily_customers c ON cust_code = customer_id AND c.batch_date = record_date
GROUP BY ALL
