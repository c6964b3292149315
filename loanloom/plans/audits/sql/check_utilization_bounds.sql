SELECT loan_id AS facility_id, account_id AS acct_id, customer_id, loan_amount AS credit_limit,
       utilized_amount, if(drawn < 0, 'negative', 'over_limit') AS problem,
       if(drawn < 0, -drawn, drawn - loan_amount)::DECIMAL(25, 2) AS excess, batch_date
FROM current_loans
WHERE utilized_amount < 0 OR utilized_amount > loan_amount
