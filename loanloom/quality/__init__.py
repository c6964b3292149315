"""Declarative data quality tests: rule definitions, evaluation and enforcement."""
