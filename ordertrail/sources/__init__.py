"""Readers and writers for exports, the warehouse, incremental tables and SQL databases."""
