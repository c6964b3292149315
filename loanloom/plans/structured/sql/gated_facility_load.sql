WITH facilities AS (
    SELECT *, count(*) OVER (PARTITION BY batch_date, ingestion_ts, loan_id) AS namesakes
    FROM judged_loan_rows WHERE source_system = 'B'
), verdicts AS (
    SELECT batch_date, ingestion_ts, count(*) AS row_count,
           count(*) FILTER ((all_but_date_ok AND origination_date <= batch_date) IS NOT TRUE)
               AS bad_rows,
           count(DISTINCT loan_id) FILTER (namesakes > 1) AS repeated_ids,
           if(bad_rows + repeated_ids = 0, 'published', 'held') AS status
    FROM facilities
    GROUP BY batch_date, ingestion_ts
), kept AS (
    SELECT DISTINCT ON (loan_id) loan_id, batch_date, ingestion_ts
    FROM facilities JOIN verdicts USING (batch_date, ingestion_ts)
    WHERE status = 'published'
    ORDER BY loan_id, (batch_date, ingestion_ts) DESC
)
SELECT verdicts.*, count(loan_id) AS current_rows
FROM verdicts LEFT JOIN kept USING (batch_date, ingestion_ts)
GROUP BY ALL
