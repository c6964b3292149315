-- The latest record of each lease, parsed into the canonical loan schema.
WITH trimmed AS (
    SELECT record_id, batch_date, ingestion_ts,
           nullif(trim(COLUMNS(* EXCLUDE (record_id, batch_date, ingestion_ts)), ' '), '')
    FROM lease_feed
)
SELECT 'C' AS source_system, contract_no AS loan_id, acct_ref AS account_id,
       lessee_ref AS customer_id,
       if(regexp_full_match(start_dt, '[0-9]{8}') AND start_dt >= '0001',
          try_strptime(start_dt, '%Y%m%d')::DATE, NULL) AS origination_date,
       'LEASE' AS loan_product,
       if(regexp_full_match(financed, '-?[0-9]+(\.[0-9]+)?'),
          try_cast(financed AS DECIMAL(15, 2)), NULL) AS loan_amount,
       NULL::DECIMAL(15, 2) AS utilized_amount,
       if(regexp_full_match(annual_rate, '-?[0-9]+(\.[0-9]+)?'),
          try_cast(annual_rate AS DECIMAL(5, 4)), NULL) AS interest_rate,
       if(regexp_full_match(tenor, '-?[0-9]+'), try_cast(tenor AS INTEGER), NULL) AS term_months,
       batch_date, ingestion_ts,
       (start_dt IS NOT NULL AND origination_date IS NULL)::INTEGER
           + (financed IS NOT NULL AND loan_amount IS NULL)::INTEGER
           + (annual_rate IS NOT NULL AND interest_rate IS NULL)::INTEGER
           + (tenor IS NOT NULL AND term_months IS NULL)::INTEGER AS failed_fields
FROM trimmed
WHERE contract_no IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY contract_no ORDER BY (batch_date, ingestion_ts, record_id) DESC)
