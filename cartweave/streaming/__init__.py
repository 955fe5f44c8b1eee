"""Structured Streaming jobs that incrementally update warehouse tables.

Each ``start_*`` function takes streaming DataFrames and returns its running queries. When restarted
on the same warehouse, a job resumes from its checkpoint. Late data is always processed unless a job
is given a ``max_lateness``, which bounds state size at the cost of dropping rows that arrive later.
"""
