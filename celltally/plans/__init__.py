"""Batch jobs from the landing folder to the report database. Each is safe to rerun after an interruption."""
