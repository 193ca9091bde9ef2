"""Atomic Parquet writes and scratch space on shared storage."""
