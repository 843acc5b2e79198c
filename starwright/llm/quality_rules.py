"""Document- and host-level quality filters, using only built-in Spark functions.

Each document is checked against the rules, and failures are aggregated per host. A beta prior, fitted to
the failure rates of all hosts, shrinks the rates of hosts with few documents towards the global mean. If a
host's smoothed rate is still too high, it is blocked and even its passing documents are dropped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.corpus import text_hash, anti_join_documents
from starwright.llm.expressions import let, total
from starwright.operators.skew import join_lookup_tables
from starwright.sources.scratch import materialize

REPEAT_WINDOW = 3

# Bounds on the prior weight, in documents. Uniform failure rates across hosts would make it infinite, so no
# evidence could block a host; hosts that either always pass or always fail would make it zero.
MIN_PRIOR_WEIGHT = 5.0
MAX_PRIOR_WEIGHT = 1_000.0

_HOST_HALF_WEIGHT_DOCS = 50
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Thresholds:
    """Quality rule thresholds. Percentages are relative to a document's word count or non-blank line count."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 25
    max_duplicate_line_percent: int = 50
    max_host_failure_rate: float = 0.6


def evaluate_documents(
    docs: DataFrame,
    host: str | Column = "source",
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Evaluate each row of ``docs`` (``doc_id``, ``text``) against the document and host rules.

    Returns the ``apply_rules`` columns plus the smoothed ``host_failure_rate``, ``host_blocked`` and ``kept``
    (no rule failed and the host is not blocked). Null or empty texts have no words and fail as too short. Rows
    with a null host are subject only to the document rules. Duplicate rows each count, and ids may be null.
    """
    rule_results = materialize(apply_rules(docs, host, thresholds))
    host_stats = evaluate_hosts(rule_results, thresholds).select(
        "host", "host_failure_rate", "host_blocked"
    )
    joined = join_lookup_tables(
        rule_results, {"host": host_stats}, spread_by=["doc_id", "text_hash"]
    ).fillna({"host_blocked": False})
    return joined.withColumn(
        "kept", (F.size("failed_rules") == 0) & ~F.col("host_blocked")
    )


def drop_low_quality(
    docs: DataFrame,
    host: str | Column = "source",
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Remove low-quality rows, preserving all columns. Rows with the same id and text are dropped together."""
    return anti_join_documents(
        docs, evaluate_documents(docs, host, thresholds).filter("NOT kept")
    )


def extract_domain(url: str | Column) -> Column:
    """Return a URL's lowercased host without ``www.``, for use as ``host``, or null if it has none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def apply_rules(
    docs: DataFrame,
    host: str | Column = "source",
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``host``, quality metrics and ``failed_rules`` names.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (non-blank lines that duplicate an earlier
    one) and ``n_repeat_words`` (words covered by trigrams that occur more than once).
    """
    text = F.coalesce("text", F.lit(""))
    metrics = docs.select(
        "doc_id",
        text_hash(),
        (F.col(host) if isinstance(host, str) else host).alias("host"),
        F.inline(F.transform(F.array(_tokenize_text(text)), _compute_metrics)),
    )
    n_words = F.col("n_words")
    n_lines = F.col("n_lines")
    rules = {
        "too_short": n_words < thresholds.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > thresholds.max_repeat_percent * n_words,
        "symbols": 100 * F.col("n_symbols") > thresholds.max_symbol_percent * n_words,
        "duplicate_lines": 100 * F.col("n_dup_lines")
        > thresholds.max_duplicate_line_percent * n_lines,
    }
    failed_rules = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    return metrics.withColumn("failed_rules", F.array_compact(failed_rules))


def evaluate_hosts(
    rule_results: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Aggregate ``apply_rules`` by ``host``: ``n_docs``, ``n_failed``, ``host_failure_rate`` and ``host_blocked``."""
    host_stats = materialize(
        rule_results.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.size("failed_rules") > 0).alias("n_failed"),
        )
    )
    prior_mean, prior_weight = estimate_beta_prior(host_stats)
    smoothed_rate = (F.col("n_failed") + prior_mean * prior_weight) / (
        F.col("n_docs") + prior_weight
    )
    # Both rates must exceed the threshold, so the prior cannot block a host whose observed rate is acceptable.
    is_blocked = (
        F.least(smoothed_rate, F.col("n_failed") / F.col("n_docs"))
        > thresholds.max_host_failure_rate
    )
    return host_stats.withColumns(
        {"host_failure_rate": smoothed_rate, "host_blocked": is_blocked}
    )


def estimate_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the mean and weight (alpha + beta) of the prior on host failure rates by the method of moments.

    A host's weight grows with its document count but saturates, so neither noisy small hosts nor the largest
    host dominate the prior. The sampling variance expected among hosts with equal rates is subtracted.
    """
    n_docs = F.col("n_docs")
    rate = F.col("n_failed") / n_docs
    host_weight = n_docs / (n_docs + _HOST_HALF_WEIGHT_DOCS)
    moments = (
        F.try_divide(F.sum(host_weight * value), F.sum(host_weight))
        for value in (rate, rate * rate, 1 / n_docs)
    )
    mean, second_moment, sampling_noise = host_stats.agg(
        *(F.round(moment, 12) for moment in moments)
    ).first()
    if mean in (None, 0, 1) or sampling_noise == 1:
        return mean or 0.0, MAX_PRIOR_WEIGHT
    correlation = (
        (second_moment - mean**2) / (mean * (1 - mean)) - sampling_noise
    ) / (1 - sampling_noise)
    prior_weight = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_WEIGHT
    return mean, min(max(prior_weight, MIN_PRIOR_WEIGHT), MAX_PRIOR_WEIGHT)


def _tokenize_text(text: Column) -> Column:
    return F.struct(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        (
            F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, f"[{_SYMBOLS}]+", ""))
        ).alias("symbols"),
    )


def _compute_metrics(parts: Column) -> Column:
    words, lines = parts["words"], parts["lines"]
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": parts["symbols"],
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. A cheap sort by hash finds candidates; sorting those by text verifies them."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicates(entries: Column, key) -> Column:
        def filter_adjacent_duplicates(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda entry, i: key(entry).isin(
                    key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
                ),
            )

        return let(F.sort_array(entries), filter_adjacent_duplicates)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
                ),
            )
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    packed_hashes = F.transform(
        first_words,
        lambda _, i: F.shiftleft(F.hash(*get_ngram(i)).cast("long"), 32) + i,
    )
    candidates = F.transform(
        find_duplicates(packed_hashes, lambda packed: F.shiftright(packed, 32)),
        unpack_ngram,
    )
    return let(
        F.sort_array(
            find_duplicates(candidates, lambda entry: entry["words"])["start"]
        ),
        count_covered_words,
    )
