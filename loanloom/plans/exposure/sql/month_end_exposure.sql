WITH views AS (
    SELECT last_day(make_date(2025, n, 1)) AS month_end, source_system, basis
    FROM range(1, 7) numbers (n), (VALUES ('A'), ('B')) systems (source_system),
         (VALUES ('restated'), ('as_known')) bases (basis)
), books AS (
    SELECT DISTINCT ON (month_end, source_system, basis, loan_id) *
    FROM views JOIN loan_rows USING (source_system)
    WHERE loan_id IS NOT NULL AND batch_date <= month_end
      AND (basis = 'restated' OR ingestion_ts::DATE <= month_end)
    ORDER BY (batch_date, ingestion_ts, record_id) DESC
)
SELECT month_end, source_system, basis, count(loan_id) AS loans,
       coalesce(sum(loan_amount), 0)::DECIMAL(25, 2) AS committed,
       coalesce(sum(drawn), 0)::DECIMAL(25, 2) AS drawn
FROM views LEFT JOIN books USING (month_end, source_system, basis)
GROUP BY ALL
