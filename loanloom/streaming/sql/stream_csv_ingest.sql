SELECT feed, file_name, count(*) FILTER (status = 'ok') AS loaded_rows,
       count(*) FILTER (status <> 'ok') AS rejected_rows,
       coalesce(sum(loan_amount) FILTER (status = 'ok'), 0)::DECIMAL(25, 2) AS total_amount
FROM loan_lines
GROUP BY ALL
