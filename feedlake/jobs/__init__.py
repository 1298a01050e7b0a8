"""Batch jobs that write to storage. Each is idempotent and safe to rerun after an interruption."""
