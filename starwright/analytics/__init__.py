"""Dashboard panels, searches, row labels and revenue reports over a ``Warehouse``."""
