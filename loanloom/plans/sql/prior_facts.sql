-- The loans that were taken over, once for every way in which they reach a customer.
WITH holders AS (
    SELECT loan_id, prior_customer.customer_id AS holder, customer_state_cd, customer_industry
    FROM prior_account_loan
    LEFT JOIN prior_account USING (account_id)
    LEFT JOIN prior_customer USING (customer_id)
)
SELECT date_trunc('month', origination_date)::DATE AS origination_month,
       customer_state_cd AS us_region, customer_industry AS industry, loan_product,
       loan_id, exposure_amount, batch_date, holder
FROM prior_loan
LEFT JOIN holders USING (loan_id)
