"""History tracking: snapshots, SCD Type 2 tables and change detection."""
