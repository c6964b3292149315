SELECT cust_code AS customer_id, company_name AS customer_name, sector AS customer_industry,
       nation AS customer_country_cd, st AS customer_state_cd, ingestion_ts
FROM customer_rows WHERE in_newest_file
