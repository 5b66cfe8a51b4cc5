"""Structured Streaming jobs that incrementally update warehouse tables.

Each `start_` function takes streaming DataFrames and returns the running query. With a trigger
`interval`, such as "1 minute", the query runs until stopped; without one it processes all available
data and terminates. When restarted on the same warehouse, it resumes from its checkpoint.

No job uses a watermark, so late-arriving rows are never dropped.
"""
