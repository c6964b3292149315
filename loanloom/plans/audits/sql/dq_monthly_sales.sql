WITH counts AS (
    SELECT count(*) - count(COLUMNS(*)) AS "not_null \0",
           count(*) FILTER (loan_count <= 0) AS "expression loan_count",
           count(*) FILTER (total_exposure <= 0) AS "expression total_exposure",
           count(*) FILTER (avg_exposure <= 0) AS "expression avg_exposure",
           count(*) FILTER (unique_customers <= 0) AS "expression unique_customers"
    FROM prior_sales
)
SELECT split_part(label, ' ', 1) AS test, split_part(label, ' ', 2) AS column_name,
       if(column_name = 'industry', 'warn', 'error') AS severity,
       failures, if(failures = 0, 'pass', severity) AS status
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME label VALUE failures)
