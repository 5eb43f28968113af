"""Structured Streaming jobs: ingest uploads and keep counts current as registrations arrive.

Each job reads a file stream, keeps its progress (and any per-key state)
in a checkpoint folder, and writes results so that a stopped job can be
restarted without losing or repeating data.
"""
