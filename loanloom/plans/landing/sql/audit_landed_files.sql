WITH headers (feed, expected) AS (VALUES
    ('term_loans', 'loan_id,account_id,customer_id,origination_date,loan_product,loan_amount,'
                   || 'interest_rate,term_months'),
    ('facilities', 'facility_id,acct_id,customer_id,open_date,product_type,credit_limit,'
                   || 'utilized_amount'),
    ('customers', 'cust_code,company_name,sector,nation,st')
), lines AS (
    SELECT *, line_no = 1 AS is_header, trim(line_text, ' ') = '' AS is_blank,
           translate(regexp_replace(line_text, '^\x{FEFF}', ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM landed_lines LEFT JOIN headers USING (feed)
)
SELECT feed, file_name,
       CASE WHEN NOT bool_or(is_header) THEN 'missing'
            WHEN bool_or(is_header AND line_text = expected) THEN 'exact'
            WHEN bool_or(is_header AND plain = expected) THEN 'equivalent'
            ELSE 'different' END AS header_status,
       count(*) FILTER (NOT is_header AND NOT is_blank) AS data_lines,
       count(*) FILTER (NOT is_header AND is_blank) AS blank_lines,
       data_lines - count(DISTINCT line_text) FILTER (NOT is_header AND NOT is_blank)
           AS repeated_lines
FROM lines
GROUP BY feed, file_name
