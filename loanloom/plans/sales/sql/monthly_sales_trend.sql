WITH totals AS (
    SELECT source_system, date_trunc('month', origination_date)::DATE AS origination_month,
           count(*) AS loans, coalesce(sum(loan_amount), 0)::DECIMAL(25, 2) AS exposure
    FROM current_loans WHERE origination_date <= DATE '2025-06-30'
    GROUP BY ALL
)
SELECT t.*,
       (sum(t.exposure) OVER (PARTITION BY t.source_system, year(t.origination_month)
                              ORDER BY t.origination_month))::DECIMAL(25, 2) AS ytd_exposure,
       if(m.exposure > 0, t.exposure::DOUBLE / m.exposure::DOUBLE - 1, NULL) AS mom_growth,
       if(y.exposure > 0, t.exposure::DOUBLE / y.exposure::DOUBLE - 1, NULL) AS yoy_growth
FROM totals t
LEFT JOIN totals m ON m.source_system = t.source_system
                  AND m.origination_month = t.origination_month - INTERVAL 1 MONTH
LEFT JOIN totals y ON y.source_system = t.source_system
                  AND y.origination_month = t.origination_month - INTERVAL 12 MONTH
