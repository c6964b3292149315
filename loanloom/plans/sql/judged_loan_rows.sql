-- Loan rows with a verdict on each column, which is null where the value is.
SELECT *,
       regexp_full_match(loan_id, if(source_system = 'A', 'L-A-', 'F-B-') || '[0-9]{4,}') AS id_ok,
       regexp_full_match(account_id, 'ACC-[0-9]{3,}') AS account_ok,
       regexp_full_match(customer_id, 'CUST-[0-9]{3,}') AS customer_ok,
       origination_date <= DATE '2025-06-30' AS date_ok,
       loan_product = if(source_system = 'A', 'TERM_LOAN', 'REVOLVER') AS product_ok,
       loan_amount > 0 AS amount_ok,
       source_system = 'B' OR interest_rate BETWEEN 0.05 AND 0.25 AS rate_ok,
       source_system = 'B' OR term_months IN (12, 24, 36, 48, 60) AS term_ok,
       id_ok AND account_ok AND customer_ok AND product_ok AND amount_ok AND rate_ok AND term_ok
           AS all_but_date_ok
FROM loan_rows
