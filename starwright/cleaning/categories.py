"""Predict each product's category from its name tokens and price bucket.

The model is naive Bayes over exact counts, stored as a table and applied with a join, so it scales to
any number of labels and terms. Each label's counts are smoothed towards the global distribution, so
that a rare label with one or two rows cannot outscore a real category. Training rows are scored
leave-one-out, so they can be used to calibrate confidence from the margin over the runner-up.

A label's score is a prior based on its row count plus the support (log weight) of each of the product's
terms. The result is identical to scoring every label for every product. To avoid most of that work, labels
are grouped into tiers of similar size and pruned when an upper bound shows they cannot rank in the top two.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.cleaning.holdout import TEST, TRAIN, role
from starwright.functions.text import empty_as_null, strip
from starwright.operators.sizing import repartition_if_small
from starwright.operators.skew import join_lookup_tables
from starwright.sources.scratch import Scratch, materialize

SMOOTHING_ROWS = 50

# Sentinel term added to every product. Its counts are the row counts of the labels.
_ANY = ""
# Log values are stored as integer thousandths, so sums are exact regardless of aggregation order.
_LOG_SCALE_FACTOR = 1_000
_MARGIN_BINS = 12
# Any three labels include at least two other than the product's own, enough to fill the top two ranks.
_NUM_TOP_CANDIDATES = 3
_PRODUCT_COLUMNS = ("product_id", "label", "role")


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each product's existing ``label``, its ``role``, and the ``predicted`` label with its ``confidence``.

    Unlabelled products have the role ``fill``. Predictions are null if there is no training data.
    """
    label = empty_as_null(F.lower(strip(F.col("category"))))
    features = repartition_if_small(products).select(
        F.col("id").alias("product_id"),
        label.alias("label"),
        role(F.col("id"), label, "fill").alias("role"),
        _extract_terms().alias("terms"),
    )
    terms = features.withColumn("term", F.explode("terms")).drop("terms")
    with Scratch(products.sparkSession) as scratch:
        term_label_counts = scratch.materialize(
            terms.filter(F.col("role") == TRAIN).groupBy("term", "label").count()
        )
        label_sizes = term_label_counts.filter(F.col("term") == _ANY).selectExpr(
            "label", "count AS size"
        )
        majority_class = label_sizes.orderBy(F.desc("size"), "label").first()
        if majority_class is None:
            return features.drop("terms").selectExpr(
                "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
            )
        term_totals = scratch.materialize(
            term_label_counts.groupBy("term").agg(F.sum("count").alias("term_rows"))
        )
        model = scratch.materialize(
            _build_term_model(term_label_counts, label_sizes, term_totals)
        )
        tiers = scratch.materialize(_summarize_tiers(model))
        search_plan = scratch.materialize(
            _plan_searches(
                join_lookup_tables(terms, {"term": tiers}, spread_by=["product_id"])
            )
        )
        candidates = scratch.materialize(_find_candidate_labels(search_plan, model))
        ranked = _rank_labels(candidates, model)
        scored = materialize(ranked.fillna({"predicted": majority_class.label}))
        margin_bins = F.broadcast(
            materialize(_count_hits_by_margin_bin(scored, label_sizes))
        )
    correct_count, total_count = (
        F.coalesce(name, F.lit(0)) for name in ("hits", "tries")
    )
    confidence = (
        correct_count + F.coalesce(1 / (1 + F.exp(-F.col("lead"))), F.lit(1.0))
    ) / (total_count + 1)
    calibrated = scored.join(margin_bins, "band", "left")
    return calibrated.select(
        "product_id", "label", "role", "predicted", confidence.alias("confidence")
    )


def evaluate_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the number of ``test_rows`` and the prediction accuracy on them."""
    is_correct = F.col("predicted").eqNullSafe(F.col("label")).cast("int")
    return predictions.filter(F.col("role") == TEST).agg(
        F.count("*").alias("test_rows"), F.avg(is_correct).alias("accuracy")
    )


def _extract_terms() -> Column:
    """Return the distinct name tokens (excluding model numbers), a log2 price bucket and the sentinel term."""
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce("name", F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    price_bucket = F.concat_ws(":", F.lit("$"), F.floor(F.log2("price")))
    return F.array_union(tokens, F.array(price_bucket, F.lit(_ANY)))


def _build_term_model(
    term_label_counts: DataFrame, label_sizes: DataFrame, term_totals: DataFrame
) -> DataFrame:
    """Compute the ``support`` and the leave-one-out ``own_support`` for each term and ``candidate`` label."""
    term_frequency = F.col("term_rows") / label_sizes.agg(F.sum("size")).first()[0]

    def compute_support(count: Column) -> Column:
        return F.when(
            F.col("term") != _ANY,
            _to_fixed_point(F.log1p(count / (SMOOTHING_ROWS * term_frequency))),
        ).otherwise(0)

    return join_lookup_tables(
        term_label_counts,
        {"label": label_sizes, "term": term_totals},
        spread_by=["term", "label"],
    ).select(
        "term",
        "term_rows",
        F.col("label").alias("candidate"),
        "size",
        F.floor(F.log2("size")).alias("tier"),
        compute_support(F.col("count")).alias("support"),
        compute_support(F.col("count") - 1).alias("own_support"),
    )


def _summarize_tiers(model: DataFrame) -> DataFrame:
    """Compute the label count, label size range, maximum support and top candidates for each term and tier."""
    rank = F.row_number().over(
        Window.partitionBy("term", "tier").orderBy(F.desc("support"), "candidate")
    )
    top_ranked = model.withColumn("place", rank).filter(
        F.col("place") <= _NUM_TOP_CANDIDATES
    )
    candidate_struct = F.struct("candidate", "size", "support", "own_support")
    top_candidates = top_ranked.groupBy("term", "tier").agg(
        F.collect_list(candidate_struct).alias("leaders")
    )
    bounds = model.groupBy("term", "tier").agg(
        F.max("term_rows").alias("term_rows"),
        F.count("*").alias("labels"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.max("support").alias("top_support"),
    )
    return bounds.join(top_candidates, ["term", "tier"])


def _plan_searches(tiers: DataFrame) -> DataFrame:
    """Flag, per product, tier and term, whether the term's labels must be ``searched`` to find the top two.

    Support is non-negative, so the top candidates' partial scores give a lower bound (``bar``) on the runner-up's
    score. Terms are ordered from most to least common. A term is pruned if a label stays below that bound even with
    the maximum support of that term and all preceding ones. ``slack`` is the most that the pruned terms can add.
    """
    is_known = (F.col("term") != _ANY) & (
        F.col("term_rows") > (F.col("role") == TRAIN).cast("int")
    )
    known_term_count = F.size(
        F.collect_set(F.when(is_known, F.col("term"))).over(
            Window.partitionBy("product_id")
        )
    )
    tiers = tiers.withColumn("known", known_term_count)
    partial_scores = _score_candidates(
        tiers.select(*_PRODUCT_COLUMNS, "known", F.inline("leaders"))
    )
    thresholds = partial_scores.groupBy("product_id").agg(
        F.get(F.sort_array(F.collect_list("score"), asc=False), 1).alias("bar")
    )

    tier_window = Window.partitionBy("product_id", "tier")
    cumulative_window = tier_window.orderBy(
        F.col("term") != _ANY, F.desc("labels"), "term"
    )
    upper_bound = _prior_upper_bound(F.col("smallest") - 1, F.col("largest")) + F.sum(
        "top_support"
    ).over(cumulative_window)
    return (
        tiers.join(thresholds, "product_id")
        .withColumn("searched", _meets_threshold(upper_bound))
        .withColumn(
            "slack",
            F.sum(F.when(F.col("searched"), 0).otherwise(F.col("top_support"))).over(
                tier_window
            ),
        )
        .select(*_PRODUCT_COLUMNS, "known", "bar", "tier", "slack", "term", "searched")
    )


def _find_candidate_labels(search_plan: DataFrame, model: DataFrame) -> DataFrame:
    """Return labels that can reach a product's threshold, with their partial ``score``, one row per unscored ``term``."""
    # Labels of equal size tie unless a term supports them, and ties are broken by label name.
    rank = F.row_number().over(Window.partitionBy("size").orderBy("candidate"))
    top_per_size = (
        model.filter(F.col("term") == _ANY)
        .withColumn("place", rank)
        .filter(F.col("place") <= _NUM_TOP_CANDIDATES)
    )
    searchable = model.filter(F.col("term") != _ANY).unionByName(
        top_per_size.drop("place")
    )
    inverted_index = searchable.select(
        _term_join_key("tier"), "candidate", "size", "support", "own_support"
    )
    search_terms = search_plan.filter("searched").select("*", _term_join_key("tier"))
    partial_scores = _score_candidates(
        join_lookup_tables(
            search_terms, {"key": inverted_index}, spread_by=["product_id"]
        ),
        "bar",
        "tier",
        "slack",
    )
    candidates = partial_scores.filter(
        _meets_threshold(F.col("score") + F.col("slack"))
    )
    unscored_terms = search_plan.filter(
        ~F.col("searched") & (F.col("term") != _ANY)
    ).select("product_id", "tier", "term")
    return candidates.join(unscored_terms, ["product_id", "tier"], "left").select(
        *_PRODUCT_COLUMNS, "candidate", "score", "term"
    )


def _rank_labels(candidates: DataFrame, model: DataFrame) -> DataFrame:
    """Return each product's ``predicted`` label, log-odds margin over the runner-up (``lead``) and margin bin (``band``)."""
    support_lookup = model.select(_term_join_key("candidate"), "support", "own_support")
    candidate_terms = join_lookup_tables(
        candidates.select("*", _term_join_key("candidate")),
        {"key": support_lookup},
        spread_by=["product_id"],
    )
    total_score = F.max("score") + F.coalesce(F.sum(_support()), F.lit(0))
    scores = candidate_terms.groupBy(*_PRODUCT_COLUMNS, "candidate").agg(
        total_score.alias("score")
    )
    rank_window = Window.partitionBy("product_id").orderBy(
        F.desc_nulls_last("score"), "candidate"
    )
    ranked = scores.select(
        *_PRODUCT_COLUMNS,
        F.when(F.col("score").isNotNull(), F.col("candidate")).alias("predicted"),
        (
            (F.col("score") - F.lead("score").over(rank_window)) / _LOG_SCALE_FACTOR
        ).alias("lead"),
        F.row_number().over(rank_window).alias("place"),
    )
    top_ranked = ranked.filter(F.col("place") == 1).drop("place")
    return top_ranked.withColumn(
        "band", F.least(F.floor(2 * F.col("lead")), F.lit(_MARGIN_BINS))
    )


def _count_hits_by_margin_bin(scored: DataFrame, label_sizes: DataFrame) -> DataFrame:
    """Count correct and total training predictions per margin bin.

    Single-row labels are excluded because leave-one-out scoring can never predict them correctly.
    """
    training_rows = join_lookup_tables(
        scored.filter(F.col("role") == TRAIN),
        {"label": label_sizes},
        spread_by=["product_id"],
    )
    correct_count = F.count_if(F.col("predicted") == F.col("label"))
    return (
        training_rows.filter("size > 1")
        .groupBy("band")
        .agg(correct_count.alias("hits"), F.count("*").alias("tries"))
    )


def _score_candidates(candidate_terms: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute the ``score`` per product and candidate from the given terms, or null if no other row has that label."""
    other_row_count = F.col("size") - _is_own_training_label().cast("int")
    support_totals = candidate_terms.groupBy(
        *_PRODUCT_COLUMNS, "known", *extra_columns, "candidate", "size"
    ).agg(F.sum(_support()).alias("support"))
    return support_totals.withColumn(
        "score", _prior_upper_bound(other_row_count, other_row_count) + F.col("support")
    )


def _prior_upper_bound(min_rows: Column, max_rows: Column) -> Column:
    """Return an upper bound on the prior of a label with ``min_rows`` to ``max_rows`` rows; exact if they are equal."""
    return _to_fixed_point(F.log(max_rows)) - F.col("known") * _to_fixed_point(
        F.log1p(min_rows / SMOOTHING_ROWS)
    )


def _support() -> Column:
    return F.when(_is_own_training_label(), F.col("own_support")).otherwise(
        F.col("support")
    )


def _is_own_training_label() -> Column:
    return (F.col("role") == TRAIN) & (F.col("candidate") == F.col("label"))


def _meets_threshold(score: Column) -> Column:
    return F.coalesce(score >= F.col("bar"), F.lit(True))


def _term_join_key(column_name: str) -> Column:
    """Build a composite join ``key`` from the term and another column. Terms never contain the space separator."""
    return F.concat("term", F.lit(" "), F.col(column_name).cast("string")).alias("key")


def _to_fixed_point(log_value: Column) -> Column:
    return F.round(log_value * _LOG_SCALE_FACTOR).cast("long")
