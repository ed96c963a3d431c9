"""Warehouse readers and storage for tables, runs and intermediate results."""
