"""End-to-end warehouse pipelines, from the feeds to the monthly view."""
