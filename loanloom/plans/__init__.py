"""The jobs of the lending warehouse.

Each job is a function of a session and a data folder that returns a DataFrame. Jobs that keep
tables also take a `warehouse_dir` and continue from what they find there; without one they start
from nothing in shared scratch space.
"""
