WITH verdicts AS (
    SELECT line_id, status = 'ok' AS is_ok FROM loan_lines
    UNION ALL
    SELECT line_id, len(fields) IS NOT DISTINCT FROM 5 FROM line_fields WHERE feed = 'customers'
)
SELECT feed, file_name, batch_date, NULL::TIMESTAMP AS dropped_ts,
       if(feed IN ('term_loans', 'facilities', 'customers'), 'landed', 'unplaced') AS status,
       count(*) FILTER (is_ok) AS landed_rows, count(*) FILTER (NOT is_ok) AS rejected_rows
FROM landed_lines
LEFT JOIN verdicts USING (line_id)
GROUP BY feed, file_name, batch_date
