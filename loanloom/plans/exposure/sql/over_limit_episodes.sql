WITH breaches AS (
    SELECT *, (
        SELECT min(later.batch_date) FROM facility_reports later
        WHERE later.facility_id = r.facility_id AND later.batch_date > r.batch_date
          AND later.utilized_amount <= later.credit_limit
    ) AS cured_date
    FROM facility_reports r WHERE utilized_amount > credit_limit
)
SELECT facility_id, min(batch_date) AS start_date, max(batch_date) AS last_date, cured_date,
       count(*) AS reports, max(utilized_amount - credit_limit)::DECIMAL(25, 2) AS peak_excess
FROM breaches
GROUP BY ALL
