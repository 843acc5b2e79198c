"""Repair issues found by the quality checks, and detect duplicates, gaps and anomalies that they miss."""
