"""Batch queries: cleansing, business reports, basket analysis, audits and quality checks."""
