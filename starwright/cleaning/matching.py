"""Record linkage: predict whether two accounts belong to the same person, using reviewed pairs as training data.

Each attribute of a pair is assigned a comparison level: missing, equal, close or different. Spark counts
the labels per combination of levels, of which there are at most a few thousand, and a logistic regression
is fitted to those counts. Training therefore takes a single pass over the data and is deterministic.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starwright.cleaning.holdout import TEST, TRAIN, role
from starwright.functions.dates import MIN_PLAUSIBLE_DATE
from starwright.functions.text import empty_as_null, normalize_phone, strip
from starwright.operators.skew import join_lookup_tables
from starwright.sources.scratch import materialize

MISSING, EQUAL, CLOSE, DIFFERENT = GRADES = range(4)

# Maximum edit distance, per attribute, for two values to count as CLOSE.
MAX_EDIT_DISTANCES = {
    "first_name": 2,
    "last_name": 2,
    "mailbox": 1,
    "phone": 2,
    "birthdate": 2,
    "country": 0,
}

RIDGE_PENALTY = 1.0
_MAX_NEWTON_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-10


def score_pairs(reviews: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Return each pair of known accounts with its ``role``, match probability (``score``) and ``predicted`` label."""
    comparisons = materialize(_compare_pairs(reviews, customers, as_of))
    label_counts = (
        comparisons.filter(F.col("role") == TRAIN)
        .groupBy(*MAX_EDIT_DISTANCES)
        .agg(F.count("*").alias("pairs"), F.count_if("same_person").alias("same"))
    )
    intercept, weights = _fit_logistic_regression(sorted(label_counts.collect()))
    log_odds = sum(
        (
            F.lit(level_weights)[F.col(attribute)]
            for attribute, level_weights in zip(MAX_EDIT_DISTANCES, weights)
        ),
        F.lit(intercept),
    )
    scored = comparisons.select(
        "review_id", "same_person", "role", (1 / (1 + F.exp(-log_odds))).alias("score")
    )
    return scored.withColumn("predicted", F.col("score") >= 0.5)


def evaluate_holdout_metrics(scored: DataFrame) -> DataFrame:
    """Return the number of ``test_rows`` and the accuracy, precision and recall on them."""
    predicted = F.col("predicted")
    actual = F.col("same_person")
    true_positives = F.count_if(predicted & actual)
    return scored.filter(F.col("role") == TEST).agg(
        F.count("*").alias("test_rows"),
        F.avg((predicted == actual).cast("int")).alias("accuracy"),
        F.try_divide(true_positives, F.count_if(predicted)).alias("precision"),
        F.try_divide(true_positives, F.count_if(actual)).alias("recall"),
    )


def _compare_pairs(reviews: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    attributes = F.struct(
        "first_name", "last_name", "email", "phone", "birthdate", "country"
    )
    account_lookups = {
        f"{side}_id": customers.select("id", attributes).toDF(f"{side}_id", side)
        for side in ("left", "right")
    }
    pairs = join_lookup_tables(
        reviews, account_lookups, spread_by=["review_id"]
    ).dropna(subset=["left", "right"])
    pairs = pairs.withColumns(
        {side: _normalize_account(F.col(side), as_of) for side in ("left", "right")}
    )
    left, right = F.col("left"), F.col("right")
    levels = (
        _comparison_level(left[attribute], right[attribute], max_edits).alias(attribute)
        for attribute, max_edits in MAX_EDIT_DISTANCES.items()
    )
    pair_role = role(F.col("review_id"), F.col("same_person"), "unreviewed")
    return pairs.select("review_id", "same_person", pair_role.alias("role"), *levels)


def _normalize_account(account: Column, as_of: date) -> Column:
    """Lowercase and trim an account's attributes, null out placeholders, and reduce the email to its local part."""

    def normalize_text(text: Column) -> Column:
        return empty_as_null(F.lower(strip(text)))

    birthdate = account["birthdate"]
    is_plausible = (birthdate > MIN_PLAUSIBLE_DATE) & (birthdate <= as_of)
    return F.struct(
        normalize_text(account["first_name"]).alias("first_name"),
        normalize_text(account["last_name"]).alias("last_name"),
        normalize_text(F.regexp_extract(account["email"], "^(.*?)(?:@|-at-)", 1)).alias(
            "mailbox"
        ),
        normalize_phone(account["phone"]).alias("phone"),
        F.when(is_plausible, birthdate.cast("string")).alias("birthdate"),
        normalize_text(account["country"]).alias("country"),
    )


def _comparison_level(left: Column, right: Column, max_edits: int) -> Column:
    is_close = F.levenshtein(left, right, max_edits) >= 0
    return (
        F.when(left == right, EQUAL)
        .when(is_close, CLOSE)
        .when(left != right, DIFFERENT)
        .otherwise(MISSING)
    )


def _fit_logistic_regression(
    label_counts: Sequence[Row],
) -> tuple[float, list[list[float]]]:
    """Fit the intercept and each attribute's level weights using damped Newton steps with a ridge penalty."""
    features = np.zeros((len(label_counts), 1 + len(MAX_EDIT_DISTANCES) * len(GRADES)))
    features[:, 0] = 1
    for index, attribute in enumerate(MAX_EDIT_DISTANCES):
        levels = np.array([row[attribute] for row in label_counts], dtype=int)
        features[np.arange(len(label_counts)), 1 + index * len(GRADES) + levels] = 1
    pair_counts, match_counts = (
        np.array([row[column] for row in label_counts], dtype=float)
        for column in ("pairs", "same")
    )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (match_counts - pair_counts * probabilities)
            - RIDGE_PENALTY * weights
        )
        hessian = (
            features.T * (pair_counts * probabilities * (1 - probabilities))
        ) @ features + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max()
        weights += step / max(step_norm, 1)
        if step_norm < _CONVERGENCE_TOLERANCE:
            break
    return (
        float(weights[0]),
        weights[1:].reshape(len(MAX_EDIT_DISTANCES), len(GRADES)).tolist(),
    )
