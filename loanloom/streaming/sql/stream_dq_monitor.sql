SELECT date_trunc('week', ingestion_ts)::DATE AS week_start, count(*) AS row_count,
       count(*) FILTER (loan_id || account_id || customer_id || origination_date || loan_product
                        || loan_amount IS NULL) AS missing_values,
       count(*) FILTER (NOT (id_ok AND account_ok AND customer_ok)) AS bad_ids,
       count(*) FILTER (origination_date > batch_date) AS future_dates,
       count(*) FILTER (NOT product_ok) AS bad_products,
       count(*) FILTER (NOT amount_ok) AS bad_limits,
       count(*) FILTER (utilized_amount < 0 OR utilized_amount > loan_amount) AS bad_utilization
FROM judged_loan_rows
WHERE source_system = 'B'
GROUP BY ALL
