"""Exact edit-distance self-join that avoids comparing all pairs within a block.

If a string is split into k + 1 segments, k edits leave at least one segment unchanged and near its
original position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011), so only strings that share such a
segment are candidate pairs. High-frequency segments, such as a common first name, use a far more
selective join key: strings within k edits are equal after deleting at most k characters from each.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.skew import join_lookup_tables
from starwright.sources.scratch import materialize

# Above this threshold, generating deletion variants is cheaper than comparing all strings that share a segment.
MAX_TEXTS_PER_SEGMENT = 2048

# Hashes the text's bigrams into a 64-bit mask. A single edit removes or adds at most two bigrams.
_BIGRAM_BITMASK_SQL = "aggregate(sequence(1, length(text)), 0L, (seen, at) -> seen | shiftleft(1L, hash(substr(text, at, 2))))"


def find_similar_texts(
    texts: DataFrame, max_edits: int, max_per_segment: int = MAX_TEXTS_PER_SEGMENT
) -> DataFrame:
    """Find all pairs of texts in the same block with an edit distance between 1 and ``max_edits``.

    Expects distinct (``block``, ``text``) rows. Returns ``block``, ``text``, ``other_text`` and their
    Levenshtein ``distance``, with ``text < other_text``.
    """
    texts = materialize(
        texts.selectExpr(
            "block", "text", "length(text) AS size", f"{_BIGRAM_BITMASK_SQL} AS bigrams"
        )
    )
    segments = _segment_signatures(
        texts,
        [(0, segment_index, 0) for segment_index in range(max_edits + 1)],
        max_edits,
    )
    probes = _segment_signatures(texts, _probe_positions(max_edits), max_edits)
    hot_signatures = materialize(
        segments.groupBy("signature").count().filter(F.col("count") > max_per_segment)
    )
    if hot_signatures.isEmpty():
        return _match_within_edit_distance(probes, segments, max_edits).distinct()

    probes, segments = (
        join_lookup_tables(df, {"signature": hot_signatures}, spread_by=["text"])
        for df in (probes, segments)
    )
    is_infrequent = F.col("count").isNull()
    pairs = _match_within_edit_distance(
        probes.filter(is_infrequent), segments.filter(is_infrequent), max_edits
    )
    deletion_variants = _deletion_signatures(
        probes.filter(~is_infrequent).select(*texts.columns).distinct(), max_edits
    )
    return pairs.unionByName(
        _match_within_edit_distance(deletion_variants, deletion_variants, max_edits)
    ).distinct()


def _probe_positions(max_edits: int) -> list[tuple[int, int, int]]:
    """Return the (length difference, segment index, shift) positions to probe for a matching segment.

    Shifts are bounded because some unchanged segment has at most one edit per segment on either side of it.
    """
    return [
        (length_diff, segment_index, shift)
        for length_diff in range(max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]


def _segment_signatures(
    texts: DataFrame, positions: Iterable[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    """Generate one segment signature per text and (``shorter_by``, ``number``, ``shift``) position.

    The hashed substring has the bounds of segment ``number`` in a text that is ``shorter_by``
    characters shorter, offset by ``shift``.
    """
    positions_sql = ", ".join(f"struct{position}" for position in positions)
    length = "(size - shorter_by)"
    start, end = (
        f"({length} * {boundary} DIV {max_edits + 1})"
        for boundary in ("number", "(number + 1)")
    )
    segment = f"substr(text, {start} + shift + 1, {end} - {start})"
    exploded_df = texts.selectExpr(
        "*", f"inline(array({positions_sql})) AS (shorter_by, number, shift)"
    )
    return exploded_df.selectExpr(
        *texts.columns, f"xxhash64(block, {length}, number, {segment}) AS signature"
    )


def _deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate a signature for each variant of a text with up to ``max_edits`` characters deleted.

    A deletion position past the end of the string is a no-op.
    """
    # The explode greatly increases the row count, so the partition count must not depend on the input size.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = texts.repartition(num_partitions, "text").withColumns(
        {"rest": F.col("text"), "cut": F.lit(1)}
    )
    for _ in range(max_edits):
        variants = variants.withColumn(
            "cut", F.explode(F.sequence("cut", F.length("rest") + 1))
        )
        variants = variants.withColumn(
            "rest", F.overlay("rest", F.lit(""), "cut", F.lit(1))
        )
    return variants.select(
        F.xxhash64("block", "rest").alias("signature"), *texts.columns
    )


def _match_within_edit_distance(
    probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    renamed_targets = targets.withColumnsRenamed(
        {name: f"other_{name}" for name in ("text", "size", "bigrams")}
    )
    # Force a sort-merge join: Spark's size estimates ignore exploded rows, so it could wrongly choose a broadcast.
    candidates = probes.join(renamed_targets.hint("merge"), ["signature", "block"])
    passes_prefilter = F.expr(
        f"greatest(bit_count(bigrams & ~other_bigrams), bit_count(other_bigrams & ~bigrams)) <= {2 * max_edits}"
        " AND (size > other_size OR text > other_text)"
    )
    distance = F.levenshtein("text", "other_text", max_edits)
    return candidates.filter(passes_prefilter & (distance > 0)).select(
        "block",
        F.least("text", "other_text").alias("text"),
        F.greatest("text", "other_text").alias("other_text"),
        distance.alias("distance"),
    )
