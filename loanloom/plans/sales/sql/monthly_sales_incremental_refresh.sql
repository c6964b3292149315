WITH old_loans AS (
    SELECT DISTINCT ON (source_system, loan_id) * FROM loan_rows
    WHERE loan_id IS NOT NULL AND batch_date <= DATE '2025-05-31'
    ORDER BY source_system, loan_id, (batch_date, ingestion_ts, record_id) DESC
), old_customers AS (
    SELECT DISTINCT ON (cust_code) * FROM customer_rows
    WHERE batch_date <= DATE '2025-05-31'
    ORDER BY cust_code, (batch_date, ingestion_ts, record_id) DESC
), facts AS (
    SELECT *, true AS is_new FROM borrower_facts
    UNION ALL
    SELECT date_trunc('month', origination_date)::DATE, st, sector, loan_product, loan_id,
           loan_amount, cust_code, false
    FROM old_loans LEFT JOIN old_customers ON cust_code = customer_id
), totals AS (
    SELECT origination_month, us_region, industry, loan_product, is_new,
           {'loans': count(DISTINCT loan_id),
            'exposure': coalesce(sum(loan_amount), 0)::DECIMAL(25, 2),
            'customers': count(DISTINCT cust_code)} AS measures
    FROM facts GROUP BY ALL
), sides AS (
    SELECT origination_month, us_region, industry, loan_product,
           max(measures) FILTER (NOT is_new) AS was, max(measures) FILTER (is_new) AS became
    FROM totals GROUP BY ALL
)
SELECT origination_month, us_region, industry, loan_product,
       CASE WHEN was IS NULL THEN 'insert' WHEN became IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       was.loans AS old_loans, became.loans AS new_loans,
       was.exposure AS old_exposure, became.exposure AS new_exposure,
       was.customers AS old_customers, became.customers AS new_customers
FROM sides
WHERE was IS DISTINCT FROM became
