WITH loans AS (
    SELECT DISTINCT ON (feed, loan_id) * FROM loan_lines
    WHERE status = 'ok' AND loan_id IS NOT NULL
    ORDER BY line_id DESC
), customers AS (
    SELECT DISTINCT ON (fields[1]) fields[1] AS cust_code, fields[3] AS sector, fields[5] AS st
    FROM line_fields WHERE feed = 'customers' AND len(fields) = 5
    ORDER BY line_id DESC
), owners AS (
    SELECT DISTINCT ON (account_id) account_id, customer_id AS owner_id FROM loans
    ORDER BY batch_date DESC, customer_id NULLS LAST
)
SELECT date_trunc('month', origination_date)::DATE AS origination_month, st AS us_region,
       sector AS industry, loan_product, count(DISTINCT loan_id) AS loan_count,
       sum(loan_amount)::DECIMAL(25, 2) AS total_exposure, avg(loan_amount) AS avg_exposure,
       count(DISTINCT cust_code) AS unique_customers, max(batch_date) AS batch_date
FROM loans
LEFT JOIN owners USING (account_id)
LEFT JOIN customers ON cust_code = owner_id
GROUP BY ALL
