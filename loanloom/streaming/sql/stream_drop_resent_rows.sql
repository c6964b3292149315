SELECT DISTINCT * EXCLUDE (record_id, ingestion_ts) FROM term_loan_feed
