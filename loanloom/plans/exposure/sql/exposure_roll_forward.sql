WITH reports AS (
    SELECT date_trunc('month', batch_date)::DATE AS report_month, utilized_amount,
           utilized_amount - lag(utilized_amount) OVER facility AS change,
           lead(batch_date) OVER facility AS replaced_on
    FROM facility_reports
    WINDOW facility AS (PARTITION BY facility_id ORDER BY batch_date)
), totals AS (
    SELECT report_month,
           sum(if(change IS NULL, utilized_amount, 0))::DECIMAL(25, 2) AS new_amount,
           sum(if(change > 0, change, 0))::DECIMAL(25, 2) AS drawdowns,
           sum(if(change < 0, -change, 0))::DECIMAL(25, 2) AS repayments,
           (SELECT sum(held.utilized_amount) FROM reports held
            WHERE held.report_month <= r.report_month
              AND (held.replaced_on <= last_day(r.report_month)) IS NOT TRUE
           )::DECIMAL(25, 2) AS closing
    FROM reports r GROUP BY report_month
)
SELECT report_month, lag(closing, 1, 0) OVER (ORDER BY report_month) AS opening,
       new_amount, drawdowns, repayments, closing
FROM totals
