-- The data lines of the landed files with their values; `fields` is null if quoting is broken.
SELECT *,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
           nullif(trim(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ' '), '')
           FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS fields
FROM landed_lines
WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
