SELECT line_id, 'ok' AS status, fields[1] AS customer_id, fields[2] AS customer_name,
       fields[3] AS customer_industry, fields[4] AS customer_country_cd,
       fields[5] AS customer_state_cd
FROM line_fields WHERE feed = 'customers' AND len(fields) = 5
UNION ALL BY NAME
SELECT line_id, 'malformed' AS status, line_text AS raw_line
FROM line_fields WHERE feed = 'customers' AND len(fields) IS DISTINCT FROM 5
