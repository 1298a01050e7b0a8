"""Structured Streaming jobs. Each ``start_*`` function takes a streaming DataFrame and returns the running query.

No job drops late rows unless it is given a ``lateness``. Batch writes are idempotent, so every job resumes from its
checkpoint without losing or duplicating rows.
"""
