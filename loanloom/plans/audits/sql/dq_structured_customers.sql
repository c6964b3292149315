WITH staged AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS namesakes
    FROM named_customer_rows WHERE in_newest_file
), counts AS (
    SELECT count(*) - count(COLUMNS([
               'customer_id', 'customer_name', 'customer_industry', 'customer_country_cd',
               'customer_state_cd', 'ingestion_ts'
           ])) AS "not_null \0",
           count(DISTINCT customer_id) FILTER (namesakes > 1) AS "unique customer_id"
    FROM staged
), results AS (
    SELECT split_part(label, ' ', 1) AS test, split_part(label, ' ', 2) AS column_name,
           if(column_name IN ('customer_industry', 'customer_state_cd'), 'warn', 'error')
               AS severity,
           failures, if(failures = 0, 'pass', severity) AS status
    FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME label VALUE failures)
)
SELECT *, bool_and(status <> 'error') OVER () AS gate_passed FROM results
