"""Data quality defect definitions and their default rates for the synthetic shop database."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.draws import Draw

SCALED_PRICE_TYPE = "decimal(12,2)"


@dataclass(frozen=True)
class Defect:
    """A data quality defect injected at a given rate. ``spoil`` takes the value and an independent random draw."""

    name: str
    rate: float
    spoil: Callable[[Column, Draw], Column]


def constant_defect(name: str, rate: float, value: object) -> Defect:
    """Return a defect that replaces the value with a constant."""
    return Defect(name, rate, lambda *_: F.lit(value))


def null_defect(rate: float) -> Defect:
    """Return a defect that replaces the value with null."""
    return constant_defect("missing", rate, None)


def integer_range_defect(name: str, rate: float, low: int, high: int) -> Defect:
    """Return a defect that replaces the value with a random 32-bit integer in the inclusive range."""
    return Defect(name, rate, lambda _, draw: draw.integer(low, high).cast("int"))


def price_range_defect(name: str, rate: float, low: str, high: str) -> Defect:
    """Return a defect that replaces the value with a random whole-cent amount in the inclusive range."""
    return Defect(name, rate, lambda _, draw: draw.decimal(Decimal(low), Decimal(high)))


def scaled_price_defect(name: str, rate: float, low: str, high: str) -> Defect:
    """Return a defect that scales a price by a random factor in the inclusive range, rounding to the nearest cent."""
    factor_range = Decimal(low), Decimal(high)
    return Defect(
        name,
        rate,
        lambda price, draw: (price * draw.decimal(*factor_range, places=6)).cast(
            SCALED_PRICE_TYPE
        ),
    )


def date_range_defect(name: str, rate: float, start: date, end: date) -> Defect:
    """Return a defect that replaces the value with a random date in the inclusive range."""
    return Defect(name, rate, lambda _, draw: draw.day(start, end))


def near_future(rate: float, as_of: date) -> Defect:
    """Return a defect that replaces the value with a random timestamp in the five years after ``as_of``."""
    start = as_of + timedelta(days=1)
    end = as_of + timedelta(days=5 * 365)
    return Defect("near_future", rate, lambda _, draw: draw.time(start, end))


def malformed_email_defects(rate: float) -> list[Defect]:
    """Return four equally likely malformed email defects whose rates sum to ``rate``."""

    def replace_at_sign(replacement: str) -> Callable[[Column, Draw], Column]:
        return lambda email, _: F.replace(email, F.lit("@"), F.lit(replacement))

    transforms = {
        "no_at": replace_at_sign("-at-"),
        "no_domain": lambda email, _: F.concat(
            F.substring_index(email, "@", 1), F.lit("@")
        ),
        "double_at": replace_at_sign("@@"),
        "spaces": replace_at_sign(" @ "),
    }
    return [
        Defect(name, rate / len(transforms), transform)
        for name, transform in transforms.items()
    ]


# Default defect rates and value ranges for the generated shop database.
NULL_RATES = {
    "first_name": 0.03,
    "last_name": 0.03,
    "email": 0.08,
    "phone": 0.02,
    "country": 0.03,
    "sku": 0.05,
    "name": 0.05,
    "category": 0.03,
    "price": 0.05,
    "customer_id": 0.04,
    "product_id": 0.04,
    "ordered_at": 0.03,
}
DUPLICATE_EMAIL_RATE = 0.04
MALFORMED_EMAIL_RATE = 0.04
DUPLICATE_SKU_RATE = 0.05
ORPHAN_RATE = 0.04
FUTURE_ORDER_RATE = 0.04
FAR_FUTURE_DEFECT = constant_defect("far_future", 0.02, date(2099, 12, 31))
FAR_PAST_DEFECT = date_range_defect(
    "far_past", 0.02, date(1880, 1, 1), date(1880, 1, 1) + timedelta(days=3650)
)
LIST_PRICE_DEFECTS = (
    price_range_defect("negative", 0.05, "-100", "-0.01"),
    constant_defect("zero", 0.05, 0),
    price_range_defect("extreme", 0.02, "50000", "999999"),
)
STOCK_DEFECTS = (integer_range_defect("negative", 0.05, -50, -1),)
QUANTITY_DEFECTS = (
    constant_defect("zero", 0.05, 0),
    integer_range_defect("negative", 0.05, -20, -1),
    integer_range_defect("extreme", 0.02, 10_000, 99_999),
)
UNIT_PRICE_DEFECTS = (
    scaled_price_defect("negated", 0.05, "-2", "-0.1"),
    scaled_price_defect("inflated", 0.05, "5", "20"),
)
