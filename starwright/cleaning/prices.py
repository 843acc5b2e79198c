"""List price ranges per category, excluding outliers."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.text import category_label
from starwright.operators.clipping import sigma_clip
from starwright.schemas import PRICE

_CENT = Decimal("0.01")


def compute_inlier_price_ranges(products: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute summary statistics of the positive prices in each category after sigma clipping.

    Outliers are removed iteratively until none remain, because extreme prices inflate the standard
    deviation and mask smaller outliers.
    """
    prices_in_cents = products.filter(F.col("price") > 0).select(
        "id",
        category_label(F.col("category")).alias("group"),
        (F.col("price") * 100).cast("long").alias("value"),
    )
    return sigma_clip(prices_in_cents, sigmas).select(
        F.col("group").alias("category"),
        F.col("count").alias("products"),
        "kept",
        F.col("rounds").cast("int"),
        (F.col("low") * _CENT).cast(PRICE).alias("min_price"),
        (F.col("high") * _CENT).cast(PRICE).alias("max_price"),
        (F.col("mean") / 100).alias("mean_price"),
        (F.col("stddev") / 100).alias("stddev_price"),
    )
