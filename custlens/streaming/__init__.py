"""Structured Streaming versions of the feed jobs.

Each job reads a table as a stream, keeps its running state in Spark's state
store (checkpointed with the query's progress) and writes every micro-batch's
changes to a table folder keyed by batch id. A replayed batch overwrites its
own folder, so restarts after a stop neither lose nor double rows; readers
reduce the change folders to the current result.
"""
