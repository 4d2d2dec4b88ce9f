"""Data quality profiling, audits and key checks."""
