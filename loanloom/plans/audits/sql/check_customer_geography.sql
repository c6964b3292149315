SELECT cust_code, nation, st,
       CASE WHEN nation IS NULL THEN 'missing_country'
            WHEN nation NOT IN (SELECT country_cd FROM country_ref) THEN 'unknown_country'
            WHEN nation <> 'US' THEN NULL
            WHEN st IS NULL THEN 'missing_state'
            WHEN st NOT IN (SELECT state_cd FROM country_state_ref WHERE country_cd = 'US')
                THEN 'unknown_state' END AS problem
FROM current_customers
WHERE problem IS NOT NULL
