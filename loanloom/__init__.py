"""A PySpark lending warehouse that builds tested loan, account and customer tables from raw feeds."""

__version__ = "0.1.0"
