WITH sizes (table_name, row_count, text_chars) AS (
    SELECT 'term_loan_feed', count(*),
           sum(length(concat(loan_id, account_id, customer_id, loan_product)))
    FROM term_loan_feed
    UNION ALL
    SELECT 'facility_feed', count(*),
           sum(length(concat(facility_id, acct_id, customer_id, product_type)))
    FROM facility_feed
    UNION ALL
    SELECT 'customer_feed', count(*),
           sum(length(concat(cust_code, company_name, sector, nation, st)))
    FROM customer_feed
    UNION ALL
    SELECT 'country_ref', count(*), sum(length(concat(*COLUMNS(*)))) FROM country_ref
    UNION ALL
    SELECT 'country_state_ref', count(*), sum(length(concat(*COLUMNS(*)))) FROM country_state_ref
    UNION ALL
    SELECT 'prior_loan', count(*), sum(length(concat(loan_id, loan_product))) FROM prior_loan
    UNION ALL
    SELECT 'prior_account_loan', count(*), sum(length(concat(account_id, loan_id)))
    FROM prior_account_loan
    UNION ALL
    SELECT 'prior_account', count(*), sum(length(concat(account_id, customer_id)))
    FROM prior_account
    UNION ALL
    SELECT 'prior_customer', count(*), sum(length(concat(*COLUMNS('^customer_'))))
    FROM prior_customer
)
SELECT if(table_name LIKE 'prior%', 'curated_layer', 'structured_layer') AS layer, table_name,
       'exported' AS status, row_count, coalesce(text_chars, 0)::BIGINT AS text_chars,
       NULL AS error
FROM sizes
UNION ALL
SELECT 'view_layer', 'retired_view', 'failed', NULL, NULL,
       'LookupError: there is no input table named retired_view'
