"""Parameters for the predefined jobs."""

from datetime import date

# Extract date of the source tables, and end date of the subsequent change feeds.
AS_OF = date(2025, 6, 30)
FEED_END = date(2025, 9, 30)

SEED = 42

# Search text and category for the sample product search.
PRODUCT_SEARCH = ("k%5_", "Audio")
