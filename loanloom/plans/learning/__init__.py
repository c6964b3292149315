"""Models that detect data quality issues the declared tests miss."""
