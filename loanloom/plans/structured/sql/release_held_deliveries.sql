WITH facilities AS (
    SELECT *, (all_but_date_ok AND origination_date <= batch_date) IS TRUE AS sound,
           ingestion_ts < max(ingestion_ts) OVER (PARTITION BY batch_date) AS resent,
           count(*) OVER same_id AS namesakes, count(DISTINCT record_id) OVER same_id AS records
    FROM judged_loan_rows WHERE source_system = 'B'
    WINDOW same_id AS (PARTITION BY batch_date, ingestion_ts, loan_id)
), judged AS (
    SELECT *,
           bool_or(NOT sound OR namesakes > 1) OVER (PARTITION BY batch_date, ingestion_ts) AS held,
           sound AND records = 1 AND NOT (held AND resent) AS usable
    FROM facilities
), kept AS (
    SELECT DISTINCT ON (loan_id) record_id FROM judged WHERE usable
    ORDER BY loan_id, (batch_date, ingestion_ts, record_id) DESC
)
SELECT batch_date, ingestion_ts, resent, count(*) FILTER (usable) AS released_rows,
       count(*) FILTER (NOT usable) AS held_rows,
       count(DISTINCT record_id) FILTER (record_id IN (SELECT record_id FROM kept)) AS applied_rows
FROM judged WHERE held
GROUP BY ALL
