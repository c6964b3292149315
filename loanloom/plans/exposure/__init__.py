"""Credit exposure reports by borrower, facility and portfolio, including trends over time."""
