WITH counts (rule, listed_by, failures) AS (VALUES
    ('values_fit_their_fields', 'check_field_lengths',
     (SELECT sum(too_long) FROM check_field_lengths)),
    ('one_term_loan_per_account', 'check_one_term_loan_per_account',
     (SELECT count(*) FROM check_one_term_loan_per_account)),
    ('utilization_given', 'check_utilization_present',
     (SELECT count(*) FROM check_utilization_present)),
    ('utilization_within_limit', 'check_utilization_bounds',
     (SELECT count(*) FROM check_utilization_bounds)),
    ('valid_country', 'check_customer_geography',
     (SELECT count(*) FROM check_customer_geography WHERE problem LIKE '%country')),
    ('state_given_in_us', 'check_customer_geography',
     (SELECT count(*) FROM check_customer_geography WHERE problem = 'missing_state')),
    ('valid_state_in_us', 'check_customer_geography',
     (SELECT count(*) FROM check_customer_geography WHERE problem = 'unknown_state')),
    ('id_in_one_system', 'check_cross_system_loan_ids',
     (SELECT count(*) FROM check_cross_system_loan_ids)),
    ('borrower_is_listed', 'check_loan_customers_exist',
     (SELECT count(*) FROM check_loan_customers_exist)),
    ('all_loans_present', 'reconcile_loans',
     (SELECT count(*) FROM reconcile_loans WHERE problem = 'missing')),
    ('account_has_a_loan', 'reconcile_accounts',
     (SELECT count(*) FROM reconcile_accounts WHERE problem = 'no_loan')),
    ('all_accounts_present', 'reconcile_accounts',
     (SELECT count(*) FROM reconcile_accounts WHERE problem = 'not_in_master')),
    ('latest_customer_record', 'reconcile_customers',
     (SELECT count(*) FROM reconcile_customers WHERE problem IN ('repeated', 'stale'))),
    ('link_is_unique', 'check_link_fanout',
     (SELECT coalesce(sum(repeated_pairs), 0) FROM check_link_fanout)),
    ('link_has_its_loans_exposure', 'reconcile_link_exposure',
     (SELECT count(*) FROM reconcile_link_exposure)),
    ('all_links_present', 'reconcile_links',
     (SELECT count(*) FROM reconcile_links WHERE problem = 'missing'))
)
SELECT rule, listed_by, failures::BIGINT AS failures, if(failures = 0, 'pass', 'error') AS status
FROM counts
