WITH runs (run_date) AS (VALUES (DATE '2024-12-31'), (DATE '2025-01-01'), (DATE '2025-06-30')),
loans AS (
    SELECT *, count(*) OVER (PARTITION BY feed, batch_date, ingestion_ts, loan_id) AS namesakes
    FROM judged_loan_rows
    QUALIFY ingestion_ts = max(ingestion_ts) OVER (PARTITION BY feed, batch_date)
), customers AS (
    SELECT *, count(*) OVER (PARTITION BY batch_date, ingestion_ts, cust_code) AS namesakes
    FROM customer_rows
    QUALIFY ingestion_ts = max(ingestion_ts) OVER (PARTITION BY batch_date)
), verdicts AS (
    SELECT feed, batch_date,
           (all_but_date_ok AND origination_date <= batch_date AND namesakes = 1) IS TRUE AS ok
    FROM loans
    UNION ALL
    SELECT 'customer_feed', batch_date,
           cust_code || company_name || nation IS NOT NULL AND namesakes = 1
    FROM customers
), owners AS (
    SELECT DISTINCT ON (batch_date, account_id) batch_date, customer_id AS cust_code FROM loans
    ORDER BY ingestion_ts DESC, customer_id
), unplaced AS (
    SELECT batch_date FROM owners
    ANTI JOIN (FROM customers WHERE st IS NOT NULL) USING (batch_date, cust_code)
), outcomes AS (
    SELECT run_date,
           CASE WHEN count(DISTINCT feed) < 3 THEN 1 WHEN NOT bool_and(ok) THEN 3
                WHEN run_date IN (FROM unplaced) THEN 5 ELSE 7 END AS failed_step
    FROM runs LEFT JOIN verdicts ON batch_date = run_date
    GROUP BY run_date
), stages (step, stage) AS (VALUES
    (1, 'check_feeds'), (2, 'run_structured'), (3, 'test_structured'),
    (4, 'run_curated'), (5, 'test_curated'), (6, 'run_views')
)
SELECT run_date, stage,
       CASE WHEN step < failed_step THEN 'success' WHEN step = failed_step THEN 'failed'
            ELSE 'skipped' END AS status
FROM outcomes, stages
