"""Batch jobs that orchestrate table writes and their data quality checks."""
