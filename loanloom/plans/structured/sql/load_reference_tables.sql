SELECT 'country_ref' AS table_name, * FROM country_ref
UNION ALL BY NAME
SELECT 'country_state_ref' AS table_name, * FROM country_state_ref
