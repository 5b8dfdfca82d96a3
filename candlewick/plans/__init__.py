"""Batch jobs that keep the stored tables up to date. Each is idempotent and safe to retry after a failure."""
