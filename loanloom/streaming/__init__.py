"""Structured Streaming jobs.

Each job processes, in micro-batches, the files that have landed since its last run on the same
`warehouse_dir`, then stops and returns its table. Checkpoints are stored in the warehouse. Spark
replays the last batch after a failure, so every job applies batches idempotently.
"""
