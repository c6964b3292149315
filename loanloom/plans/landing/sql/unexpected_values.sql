WITH offending AS (
    SELECT *, if(source_system = 'A', 'loan_product', 'product_type') AS column_name,
           loan_product AS bad_value
    FROM judged_loan_rows WHERE NOT product_ok
    UNION ALL
    SELECT *, 'term_months', term_months::TEXT FROM judged_loan_rows WHERE NOT term_ok
)
SELECT feed, column_name, bad_value, count(*) AS row_count, count(DISTINCT loan_id) AS loans,
       min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date
FROM offending
GROUP BY ALL
