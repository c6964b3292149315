-- All rows of the customer feed, space-trimmed and with null for empty text.
SELECT record_id, batch_date, ingestion_ts,
       nullif(trim(cust_code, ' '), '') AS cust_code,
       nullif(trim(company_name, ' '), '') AS company_name,
       nullif(trim(sector, ' '), '') AS sector,
       nullif(trim(nation, ' '), '') AS nation,
       nullif(trim(st, ' '), '') AS st,
       rank() OVER (ORDER BY batch_date DESC, ingestion_ts DESC) = 1 AS in_newest_file
FROM customer_feed
