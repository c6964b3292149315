WITH reports AS (
    SELECT *, lead(batch_date) OVER (PARTITION BY facility_id ORDER BY batch_date) AS replaced_on
    FROM facility_reports WHERE credit_limit > 0
), days AS (
    SELECT *, unnest(range(batch_date, least(replaced_on, DATE '2025-07-01'), INTERVAL 1 DAY)) AS d
    FROM reports
)
SELECT facility_id, date_trunc('month', d)::DATE AS report_month,
       count(*)::INTEGER AS covered_days, avg(utilized_amount) AS avg_drawn,
       max(utilized_amount) AS peak_drawn,
       sum(utilized_amount)::DOUBLE / sum(credit_limit)::DOUBLE AS utilization
FROM days
GROUP BY ALL
