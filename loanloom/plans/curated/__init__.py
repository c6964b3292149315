"""The curated layer: loans, accounts and customers, conformed across source systems."""
