"""Reproducible synthetic test data with known defect rates, at any scale."""
