"""Data cleaning, deduplication and machine learning jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starwright.cleaning import (
    anomalies,
    categories,
    clean_load,
    duplicates,
    emails,
    identity,
    matching,
    prices,
)
from starwright.plans.settings import AS_OF
from starwright.sources.scratch import materialize, new_scratch_path
from starwright.sources.tables import read_source, read_table
from starwright.warehouse.views import SourceWarehouse

logger = logging.getLogger(__name__)


def repair_customer_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Write customers with repaired emails and return each original email, cleaned email and repair status."""
    repaired = emails.store_repaired_emails(
        read_table(spark, folder, "src_customers"), new_scratch_path(spark)
    )
    return repaired.select("id", "email", "clean_email", "status")


def find_double_submitted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate order lines that were resubmitted under a new ID."""
    return duplicates.find_duplicate_orders(read_table(spark, folder, "src_orders"))


def find_near_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer pairs with the same birthdate and names within an edit distance of two."""
    return duplicates.near_duplicate_customers(
        read_table(spark, folder, "src_customers"), AS_OF
    )


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customer accounts into connected components linked by shared emails or phone numbers."""
    return identity.cluster_by_contact(SourceWarehouse.at(spark, folder).customers)


def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write one golden record per person and the account-to-person mapping, and return the golden records."""
    return identity.merge_customers(
        SourceWarehouse.at(spark, folder), new_scratch_path(spark)
    ).read(identity.PEOPLE)


def clean_and_load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load a star schema of deduplicated customers and valid order lines, and return each source line's disposition."""
    return clean_load.get_line_dispositions(
        clean_load.clean_and_load(spark, folder, new_scratch_path(spark), AS_OF)
    )


def clip_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the list price range for each category, excluding outliers."""
    return prices.compute_inlier_price_ranges(read_table(spark, folder, "src_products"))


def predict_missing_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for every product and log the holdout accuracy."""
    predictions = materialize(
        categories.predict_categories(read_table(spark, folder, "src_products"))
    )
    logger.info(
        "Category model: %s",
        categories.evaluate_holdout_accuracy(predictions).first().asDict(),
    )
    return predictions


def learn_customer_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the match probability of each customer pair in the review table, and log holdout precision and recall."""
    reviews, customers = (
        read_table(spark, folder, name) for name in ("match_reviews", "src_customers")
    )
    scored_pairs = matching.score_pairs(reviews, customers, AS_OF)
    logger.info(
        "Matching model: %s",
        matching.evaluate_holdout_metrics(scored_pairs).first().asDict(),
    )
    return scored_pairs


def score_order_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each order line relative to its product and customer."""
    return anomalies.score_orders(read_source(spark, folder), AS_OF)
