"""Readers and writers for source tables, databases, raw exports and published results."""
