"""Line totals and revenue, in exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.schemas import AMOUNT, LINE_TOTAL

# A unit price may differ from the list price by this much before it counts as a mismatch.
PRICE_TOLERANCE = 1


def line_total(
    quantity_col: str = "quantity", unit_price_col: str = "unit_price"
) -> Column:
    """Return the signed product of quantity and unit price, or null if either is null."""
    return (F.col(quantity_col) * F.col(unit_price_col)).cast(LINE_TOTAL)


def is_positive_line(
    quantity_col: str = "quantity", unit_price_col: str = "unit_price"
) -> Column:
    """Return whether the line total is positive and counts as revenue, including when both factors are negative.

    Comparing signs avoids a high-precision multiplication and allows predicate pushdown.
    """
    quantity = F.col(quantity_col)
    price = F.col(unit_price_col)
    return ((quantity > 0) & (price > 0)) | ((quantity < 0) & (price < 0))


def amount_or_zero(amount: Column | str) -> Column:
    """Coalesce a null amount to zero and cast to the reporting type."""
    return F.coalesce(amount, F.lit(0)).cast(AMOUNT)


def revenue() -> Column:
    """Return an aggregate that sums positive ``line_total`` values, or zero if there are none."""
    return amount_or_zero(F.sum(F.when(F.col("line_total") > 0, F.col("line_total"))))


def prices_differ(unit_price: Column, list_price: Column) -> Column:
    """Return whether the prices differ by more than ``PRICE_TOLERANCE``, or null if either is null."""
    return F.abs(unit_price - list_price) > PRICE_TOLERANCE
