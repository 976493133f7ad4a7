"""Batch jobs that publish or modify stored data. Each is safe to rerun after an interruption."""
