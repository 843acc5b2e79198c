"""Statistical anomaly detection for order lines, complementing the rule-based checks.

Quantity and unit price are compared with the product's other lines, and the line total with the
customer's, all on a log scale. Baselines for products and customers with few lines are shrunk towards
a global prior, and each line is excluded from its own baseline (leave-one-out) so that it cannot mask
itself. Extreme outliers would inflate the variance and mask smaller ones, so the baselines are
iteratively refitted on inliers only.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.flags import flag_names
from starwright.operators.concurrency import run_concurrently
from starwright.operators.reshape import with_computed_columns
from starwright.operators.skew import join_lookup_tables
from starwright.quality.defects import order_defects
from starwright.sources.scratch import Scratch, materialize
from starwright.sources.tables import Source
from starwright.warehouse.views import SourceWarehouse

# The measures to compare within each dimension key.
MEASURES = {"product_key": ("quantity", "unit_price"), "customer_key": ("line_total",)}
ANOMALY_Z_THRESHOLD = 4.0
INLIER_Z_THRESHOLD = 3.0
REFIT_ITERATIONS = 3

# Log values are stored as integers in 1% steps, so sums are exact regardless of aggregation order.
_LOG_SCALE_FACTOR = 100
# Number of lines at which a group's own variance has the same weight as the global prior.
_PRIOR_LINES = 10
# Floor the standard deviation at 5%; otherwise any discount on a fixed price would get an infinite z-score.
_MIN_VARIANCE = 5.0**2
# Offset quantities before the log transform so that small changes, such as 3 units instead of 1, are not flagged.
_LOG_OFFSETS = {"quantity": 10}


@dataclass(frozen=True)
class _Prior:
    """Global prior for a measure: its mean, within-group variance and between-group variance."""

    mean: float
    within: float
    between: float


def score_orders(source: Source, as_of: date) -> DataFrame:
    """Return each order line's z-scores, ``score``, ``reason`` and ``is_anomaly`` flag.

    ``score`` is the largest absolute z-score, and ``reason`` is the measure it belongs to. ``defects``
    lists the rule-based checks that the line fails, so anomalies without defects are new findings.
    """
    measures = [name for names in MEASURES.values() for name in names]
    lines = SourceWarehouse(source).lines()
    lines = lines.select(
        *("order_id", "order_date", "quantity", "unit_price", *MEASURES),
        *(_log_transform(name).alias(f"log_{name}") for name in measures),
        *(F.lit(True).alias(f"{name}_is_typical") for name in measures),
    )
    with Scratch(source.spark) as scratch:
        for iteration in range(1, REFIT_ITERATIONS + 1):
            enriched, priors = _join_baseline_stats(
                lines, scratch.materialize, members={}
            )
            inlier_flags = {
                f"{name}_is_typical": F.abs(_z_score(name, priors[name]))
                <= INLIER_Z_THRESHOLD
                for name in measures
            }
            materialize_fn = (
                materialize if iteration == REFIT_ITERATIONS else scratch.materialize
            )
            lines = materialize_fn(
                enriched.withColumns(inlier_flags).select(*lines.columns)
            )

    members = {
        "product_key": source.products.selectExpr(
            "id AS product_key", "price AS list_price", "true AS known_product"
        ),
        "customer_key": source.customers.selectExpr(
            "id AS customer_key", "true AS known_customer"
        ),
    }
    enriched, priors = _join_baseline_stats(lines, materialize, members)
    enriched = enriched.fillna(False, ["known_product", "known_customer"])
    z_scores = {f"{name}_z": _z_score(name, prior) for name, prior in priors.items()}
    scored = with_computed_columns(
        enriched, {**z_scores, "defects": flag_names(order_defects(as_of))}
    )

    abs_z_scores = {name: F.coalesce(F.abs(f"{name}_z"), F.lit(0.0)) for name in priors}
    score = F.greatest(*abs_z_scores.values())
    reason = F.coalesce(
        *(
            F.when((abs_z == score) & (score > 0), name)
            for name, abs_z in abs_z_scores.items()
        )
    )
    anomaly_columns = {
        "score": score,
        "is_anomaly": score > ANOMALY_Z_THRESHOLD,
        "reason": reason,
    }
    return scored.withColumns(anomaly_columns).select(
        "order_id", *anomaly_columns, *z_scores, "defects"
    )


def _log_transform(measure: str) -> Column:
    """Return the fixed-point log of a measure, or null for non-positive values, which the rule-based checks cover."""
    value = F.col(measure).cast("double")
    return F.when(
        value > 0,
        F.floor(F.log(value + _LOG_OFFSETS.get(measure, 0)) * _LOG_SCALE_FACTOR),
    )


def _join_baseline_stats(
    lines: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame],
    members: Mapping[str, DataFrame],
) -> tuple[DataFrame, dict[str, _Prior]]:
    """Join per-key baseline statistics and any ``members`` columns to the lines; also return each measure's prior."""

    def build_lookup(key: str) -> DataFrame:
        stats = _compute_baseline_stats(lines, key)
        return materialize_fn(
            stats.join(members[key], key, "left") if key in members else stats
        )

    baselines = dict(
        zip(
            MEASURES,
            run_concurrently(
                lines.sparkSession, (partial(build_lookup, key) for key in MEASURES)
            ),
        )
    )
    priors = {
        name: prior
        for key in baselines
        for name, prior in _estimate_priors(baselines[key], MEASURES[key]).items()
    }
    return join_lookup_tables(lines, baselines, spread_by=["order_id"]), priors


def _compute_baseline_stats(lines: DataFrame, key: str) -> DataFrame:
    """Compute the count, sum and sum of squares of each measure's inliers for every non-null key."""

    def aggregate_moments(name: str) -> Column:
        value = F.when(F.col(f"{name}_is_typical"), F.col(f"log_{name}"))
        return F.struct(
            F.count(value).alias("n"),
            F.sum(value).alias("sum"),
            F.sum(value * value).alias("squares"),
        )

    return (
        lines.dropna(subset=key)
        .groupBy(key)
        .agg(*(aggregate_moments(name).alias(f"{name}_norm") for name in MEASURES[key]))
    )


def _estimate_priors(
    baselines: DataFrame, measures: Sequence[str]
) -> dict[str, _Prior]:
    def pool_moments(baseline: Column) -> Column:
        n, total, sum_squares = (
            baseline[field].cast("double") for field in ("n", "sum", "squares")
        )
        mean = F.try_divide(F.sum(total), F.sum(n))
        within_variance = F.try_divide(
            F.sum(sum_squares - F.try_divide(total * total, n)),
            F.sum(F.greatest(n - 1, F.lit(0))),
        )
        return F.array(
            mean,
            within_variance,
            F.try_divide(F.sum(sum_squares), F.sum(n)) - mean * mean,
        )

    pooled_stats = baselines.agg(
        *(pool_moments(F.col(f"{name}_norm")) for name in measures)
    ).first()
    return {
        name: _build_prior(*moments) for name, moments in zip(measures, pooled_stats)
    }


def _build_prior(
    mean: float | None, within_variance: float | None, total_variance: float | None
) -> _Prior:
    """Build a prior, rounded so that it does not depend on Spark's floating-point summation order."""
    total_variance = total_variance or 0.0
    within_variance = max(
        total_variance if within_variance is None else within_variance, _MIN_VARIANCE
    )
    return _Prior(
        *(
            round(value, 3)
            for value in (
                mean or 0.0,
                within_variance,
                max(total_variance - within_variance, within_variance / 1000),
            )
        )
    )


def _z_score(measure: str, prior: _Prior) -> Column:
    """Return a line's leave-one-out z-score against its group's baseline, shrunk towards the prior."""
    value = F.col(f"log_{measure}").cast("double")
    baseline = F.col(f"{measure}_norm")
    is_inlier = F.col(f"{measure}_is_typical").cast("int")
    row_contributions = {
        "n": is_inlier,
        "sum": is_inlier * value,
        "squares": is_inlier * value * value,
    }
    n, total, sum_squares = (
        F.coalesce(baseline[field] - contribution, F.lit(0.0))
        for field, contribution in row_contributions.items()
    )
    prior_weight = prior.within / prior.between
    mean = (total + prior_weight * prior.mean) / (n + prior_weight)
    squared_deviations = F.greatest(
        sum_squares - total * total / F.greatest(n, F.lit(1)), F.lit(0)
    )
    variance = (squared_deviations + _PRIOR_LINES * prior.within) / (
        F.greatest(n - 1, F.lit(0)) + _PRIOR_LINES
    )
    return (value - mean) / F.sqrt(
        F.greatest(variance, F.lit(_MIN_VARIANCE)) + prior.within / (n + prior_weight)
    )
