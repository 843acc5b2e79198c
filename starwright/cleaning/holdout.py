"""Deterministic train/test split of labelled rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
HOLDOUT_MODULUS = 5


def role(key: Column, label: Column, unlabelled_role: str) -> Column:
    """Return ``unlabelled_role`` for null labels, test for keys divisible by ``HOLDOUT_MODULUS``, and train otherwise."""
    return (
        F.when(label.isNull(), unlabelled_role)
        .when(key % HOLDOUT_MODULUS == 0, TEST)
        .otherwise(TRAIN)
    )
