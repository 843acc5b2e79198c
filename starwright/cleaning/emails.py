"""Repair known formatting errors in email addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.text import normalize_email, is_email
from starwright.sources.store import publish

REPAIRED_CUSTOMERS = "customers_with_clean_email"


def repair_emails(customers: DataFrame) -> DataFrame:
    """Add ``clean_email`` (lowercase or null) and its ``status``: missing, valid, repaired or unrepairable."""
    email = F.col("email")
    clean_email = F.col("clean_email")
    cleaned = customers.withColumn(
        "clean_email",
        F.when(is_email(email), F.lower(email)).otherwise(
            normalize_email(_repair_email(email))
        ),
    )
    status = (
        F.when(email.isNull(), "missing")
        .when(clean_email.isNull(), "unrepairable")
        .when(clean_email == F.lower(email), "valid")
        .otherwise("repaired")
    )
    return cleaned.withColumn("status", status)


def store_repaired_emails(customers: DataFrame, location: str) -> DataFrame:
    """Overwrite and return the table of customers with their original and cleaned emails."""
    with publish(customers.sparkSession, location) as publication:
        publication.replace_table(REPAIRED_CUSTOMERS, repair_emails(customers))
    return publication.current.read(REPAIRED_CUSTOMERS)


def _repair_email(email: Column) -> Column:
    without_whitespace = F.translate(email, " \t\r\n", "")
    with_at_sign = F.when(email.contains("@"), without_whitespace).otherwise(
        F.replace(without_whitespace, F.lit("-at-"), F.lit("@"))
    )
    return F.regexp_replace(with_at_sign, "@+", "@")
