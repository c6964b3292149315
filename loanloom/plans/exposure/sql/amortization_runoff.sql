WITH payments AS (
    SELECT origination_date, loan_amount::DOUBLE AS amount, interest_rate::DOUBLE / 12 AS r,
           term_months AS n, amount * r / (1 - pow(1 + r, -n)) AS instalment,
           unnest(generate_series(1, term_months)) AS k
    FROM current_loans
    WHERE source_system = 'A' AND origination_date <= DATE '2025-06-30' AND loan_amount > 0
      AND interest_rate BETWEEN 0.05 AND 0.25 AND term_months IN (12, 24, 36, 48, 60)
), balances AS (
    -- A balance is the present value of the instalments that are still to be paid.
    SELECT *, instalment * (1 - pow(1 + r, k - 1 - n)) / r AS opening,
           instalment * (1 - pow(1 + r, k - n)) / r AS closing
    FROM payments
)
SELECT (date_trunc('month', origination_date) + to_months(k))::DATE AS payment_month,
       count(*) AS paying_loans, count(*) FILTER (k = n) AS maturing_loans,
       sum(opening * r) AS interest, sum(instalment - opening * r) AS principal,
       sum(closing) AS closing_balance
FROM balances
GROUP BY ALL
