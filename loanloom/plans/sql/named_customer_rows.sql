-- Customer rows in the columns of the customer master, with the names of their places.
SELECT cust_code AS customer_id, company_name AS customer_name, sector AS customer_industry,
       st AS customer_state_cd,
       (SELECT state_name FROM country_state_ref WHERE country_cd = nation AND state_cd = st)
           AS customer_state_name,
       nation AS customer_country_cd,
       (SELECT country_name FROM country_ref WHERE country_cd = nation) AS customer_country_name,
       ingestion_ts, in_newest_file, batch_date, record_id
FROM customer_rows
