WITH loans AS (
    SELECT *, count(*) OVER (PARTITION BY feed, loan_id) AS namesakes FROM loaded_loan_rows
), counts AS (
    SELECT model,
           count(record_id) - count(COLUMNS([
               'loan_id', 'account_id', 'customer_id', 'origination_date', 'loan_product',
               'loan_amount', 'interest_rate', 'term_months', 'batch_date', 'ingestion_ts'
           ])) AS "not_null \0",
           count(DISTINCT loan_id) FILTER (namesakes > 1) AS "unique loan_id",
           count(DISTINCT loan_product) FILTER (NOT product_ok) AS "accepted_values loan_product",
           count(DISTINCT term_months) FILTER (NOT term_ok) AS "accepted_values term_months",
           count(*) FILTER (NOT id_ok) AS "expression loan_id",
           count(*) FILTER (NOT account_ok) AS "expression account_id",
           count(*) FILTER (NOT customer_ok) AS "expression customer_id",
           count(*) FILTER (NOT date_ok) AS "expression origination_date",
           count(*) FILTER (NOT amount_ok) AS "expression loan_amount",
           count(interest_rate) FILTER (model = 'B' OR NOT rate_ok) AS "expression interest_rate",
           count(term_months) AS "expression term_months"
    FROM (VALUES ('A'), ('B')) models (model) LEFT JOIN loans ON source_system = model
    GROUP BY model
)
SELECT model, split_part(label, ' ', 1) AS test, split_part(label, ' ', 2) AS column_name,
       failures, if(failures = 0, 'pass', 'error') AS status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE model) INTO NAME label VALUE failures)
WHERE model || ' ' || label NOT IN (
    'A expression term_months', 'B accepted_values term_months',
    'B not_null interest_rate', 'B not_null term_months')
