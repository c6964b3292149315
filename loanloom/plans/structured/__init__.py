"""The structured layer: source data mapped to canonical column names and types."""
