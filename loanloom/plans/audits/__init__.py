"""Data quality jobs that validate tables and diagnose failures."""
