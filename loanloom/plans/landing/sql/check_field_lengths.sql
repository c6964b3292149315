WITH widths (feed, column_name, max_allowed) AS (VALUES
    ('term_loan_feed', 'loan_id', 20), ('term_loan_feed', 'account_id', 20),
    ('term_loan_feed', 'customer_id', 20), ('term_loan_feed', 'loan_product', 50),
    ('facility_feed', 'facility_id', 20), ('facility_feed', 'acct_id', 20),
    ('facility_feed', 'customer_id', 20), ('facility_feed', 'product_type', 50),
    ('customer_feed', 'cust_code', 20), ('customer_feed', 'company_name', 200),
    ('customer_feed', 'sector', 100), ('customer_feed', 'nation', 2), ('customer_feed', 'st', 2)
), texts AS (
    SELECT 'term_loan_feed' AS feed, column_name, content FROM term_loan_feed
    UNPIVOT (content FOR column_name IN (loan_id, account_id, customer_id, loan_product))
    UNION ALL
    SELECT 'facility_feed', column_name, content FROM facility_feed
    UNPIVOT (content FOR column_name IN (facility_id, acct_id, customer_id, product_type))
    UNION ALL
    SELECT 'customer_feed', column_name, content FROM customer_feed
    UNPIVOT (content FOR column_name IN (cust_code, company_name, sector, nation, st))
)
SELECT feed, column_name, max_allowed, max(length(content))::INTEGER AS longest,
       count(*) FILTER (length(content) > max_allowed) AS too_long,
       count(*) FILTER (length(trim(content, ' ')) > max_allowed) AS too_long_trimmed
FROM widths LEFT JOIN texts USING (feed, column_name)
GROUP BY ALL
