"""Structured Streaming jobs that incrementally update a store.

Each job takes a stream and a store. By default it processes all available data and returns; given a trigger interval
in ``every``, such as ``"1 minute"``, it keeps running. Checkpoints are kept in the store, so rerunning a job resumes
it. The final tables are independent of arrival order, micro-batch boundaries and restarts.
"""
