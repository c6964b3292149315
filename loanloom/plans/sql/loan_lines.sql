-- The data lines of the loan files with their typed values and their status.
WITH typed AS (
    SELECT *, feed = 'term_loans' AS is_term_loan,
           [if(regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?'), f, NULL) FOR f IN fields] AS numbers,
           fields[1] AS loan_id, fields[2] AS account_id, fields[3] AS customer_id,
           if(regexp_full_match(fields[4], '[0-9]{4}(-[0-9]{2}){2}') AND fields[4] >= '0001',
              try_cast(fields[4] AS DATE), NULL) AS origination_date,
           fields[5] AS loan_product,
           try_cast(numbers[6] AS DECIMAL(15, 2)) AS loan_amount,
           if(is_term_loan, NULL, try_cast(numbers[7] AS DECIMAL(15, 2))) AS utilized_amount,
           if(is_term_loan, try_cast(numbers[7] AS DECIMAL(5, 4)), NULL) AS interest_rate,
           if(numbers[8] LIKE '%.%', NULL, try_cast(numbers[8] AS INTEGER)) AS term_months
    FROM line_fields
    WHERE feed IN ('term_loans', 'facilities')
)
SELECT *,
       CASE WHEN len(fields) IS DISTINCT FROM if(is_term_loan, 8, 7) THEN 'malformed'
            WHEN fields[4] IS NOT NULL AND origination_date IS NULL
              OR fields[6] IS NOT NULL AND loan_amount IS NULL
              OR fields[7] IS NOT NULL AND utilized_amount IS NULL AND interest_rate IS NULL
              OR fields[8] IS NOT NULL AND term_months IS NULL THEN 'bad_value'
            ELSE 'ok' END AS status
FROM typed
