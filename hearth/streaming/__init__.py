"""Structured Streaming versions of ingest, upsert and the maintained reports.

Every stream keeps its progress in a checkpoint folder, so it can be stopped
and restarted at any point: the file sink's commit log makes appends
exactly-once, and micro-batch merges are keyed by the batch id so a replayed
batch replaces its own output instead of adding to it.
"""
