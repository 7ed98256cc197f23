"""Structured Streaming jobs over watched directories.

Each job stores its checkpoint in its output directory and writes batches idempotently. When restarted
with the same output path, it resumes from the checkpoint without losing or duplicating rows.
"""
