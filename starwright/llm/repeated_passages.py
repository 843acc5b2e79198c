"""Remove passages that already occur in an earlier document, using prefix doubling over suffixes.

Suffixes are initially ranked by their first few bytes. Each iteration pairs the rank at a position with
the rank at an increasing offset, then sorts and re-ranks the pairs, doubling the prefix length that a rank
represents. A suffix is filtered out as soon as no other document shares its prefix. Suffixes that remain
at the length threshold start a repeated passage, which is removed from every document but the first.

Ranking every byte would shuffle the corpus a hundred times over, so ``fragments`` first filters out text
that cannot repeat and deduplicates identical fragments. This does not affect the result.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.corpus import text_hash, workspace
from starwright.llm.expressions import total_span_length, let, merge_spans
from starwright.llm.fragments import (
    CONTESTED,
    COPY,
    MAX_FRAGMENT_WINDOWS,
    MIN_WINDOW_BYTES,
    find_shared_fragments,
)
from starwright.operators.skew import join_lookup_tables
from starwright.sources.scratch import Scratch, materialize

PASSAGE_BYTES = 50
SEED_LENGTH_BYTES = 8
MIN_TASK_FRAGMENTS = 1_000
MAX_TASK_FRAGMENTS = 25_000

_TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]


def remove_repeated_passages(
    docs: DataFrame,
    passage_bytes: int = PASSAGE_BYTES,
    max_task_fragments: int = MAX_TASK_FRAGMENTS,
) -> DataFrame:
    """Remove every substring of ``passage_bytes`` UTF-8 bytes that also occurs under a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``removed`` (merged byte spans), ``n_removed``
    (their total length) and ``kept`` (the remaining bytes, which may include partial UTF-8 characters).
    Substrings are matched against the original input and never cross document boundaries.
    ``max_task_fragments`` limits the work per task and does not affect the result.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other. Rows with
    a null id cannot be ordered, so they are left intact and cause no removals in other rows.
    """
    if passage_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"Passages must have at least {MIN_WINDOW_BYTES} bytes")
    total_bytes_expr = F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    total_bytes, ids_are_unique = docs.agg(
        total_bytes_expr, F.count("doc_id") == F.count_distinct("doc_id")
    ).first()
    texts = docs.select(
        F.col("doc_id").cast("long"),
        # Use a constant when ids are unique, since it compresses to almost nothing in shuffles.
        (F.lit(0).cast("long") if ids_are_unique else text_hash()).alias("text_hash"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    with workspace(docs.sparkSession) as scratch:
        fragments = scratch.materialize(
            find_shared_fragments(
                texts.filter("doc_id IS NOT NULL"), passage_bytes, total_bytes
            )
        )
        candidates = fragments.filter(F.col("state") == CONTESTED)
        repeated_windows = _find_repeated_windows(
            candidates, texts, passage_bytes, max_task_fragments, scratch
        )
        duplicates = fragments.filter(F.col("state") == COPY).select(
            *_TEXT_KEY_COLUMNS, "start", "windows"
        )
        span = F.struct(
            "start",
            (F.col("start") + F.col("windows") + (passage_bytes - 1)).alias("end"),
        )
        spans = (
            duplicates.unionByName(repeated_windows)
            .repartition(*_TEXT_KEY_COLUMNS)
            .groupBy(*_TEXT_KEY_COLUMNS)
            .agg(F.collect_list(span).alias("spans"))
        )
        removals = materialize(
            spans.select(
                *_TEXT_KEY_COLUMNS, merge_spans(F.col("spans")).alias("removed")
            )
        )
    removed_spans = F.coalesce("removed", F.array())
    return texts.join(removals, _TEXT_KEY_COLUMNS, "left").select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        removed_spans.alias("removed"),
        total_span_length(removed_spans).alias("n_removed"),
        _remove_byte_ranges(F.col("text"), removed_spans).alias("kept"),
    )


def doubling_offsets(passage_bytes: int) -> list[int]:
    """Return each iteration's offset: the prefix length ranked so far, capped so the total is ``passage_bytes``."""
    offsets = []
    while (prefix_length := SEED_LENGTH_BYTES + sum(offsets)) < passage_bytes:
        offsets.append(min(prefix_length, passage_bytes - prefix_length))
    return offsets


def _find_repeated_windows(
    candidates: DataFrame,
    texts: DataFrame,
    passage_bytes: int,
    max_task_fragments: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the windows of candidate fragments that also occur in an earlier document.

    Identical windows share an anchor, so a single shuffle by anchor covers the sorts of every iteration.
    Suffixes of skewed anchors, which would fill a task on their own, are instead shuffled by pair each iteration.
    """
    num_candidates = candidates.count()
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fragments_per_task = min(
        max(num_candidates // num_partitions, MIN_TASK_FRAGMENTS), max_task_fragments
    )
    skewed_anchors = scratch.materialize(
        candidates.groupBy("anchor")
        .count()
        .filter(F.col("count") > fragments_per_task)
        .select("anchor")
    )
    passage = F.substring(
        "text", F.col("start") + 1, F.col("windows") + (passage_bytes - 1)
    )
    fragments = scratch.materialize(
        candidates.join(texts, _TEXT_KEY_COLUMNS).select(
            "anchor", *_TEXT_KEY_COLUMNS, "start", "windows", passage.alias("bytes")
        )
    )
    # Each fragment explodes into dozens of rows, so shuffle size is a poor guide to the partition count.
    unskewed_fragments = fragments.join(
        skewed_anchors, "anchor", "left_anti"
    ).repartition(num_candidates // fragments_per_task + 1, "anchor")
    repeated_windows = _run_prefix_doubling(
        unskewed_fragments, passage_bytes, _rank_within_partitions
    )
    if not skewed_anchors.isEmpty():
        skewed_fragments = fragments.join(skewed_anchors, "anchor", "left_semi")
        repeated_windows = repeated_windows.unionByName(
            _run_prefix_doubling(
                skewed_fragments,
                passage_bytes,
                partial(_rank_across_partitions, scratch),
            )
        )
    return repeated_windows


def _run_prefix_doubling(
    fragments: DataFrame,
    passage_bytes: int,
    rank_pairs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    first_offset, *remaining_offsets = doubling_offsets(passage_bytes)
    suffixes = fragments.withColumn(
        "at", F.explode(_required_suffix_positions(remaining_offsets))
    )
    # Cast to string: Spark compares strings bytewise in place, but copies binary values first.
    left, right = (
        F.substring("bytes", F.col("at") + 1 + shift, SEED_LENGTH_BYTES).cast("string")
        for shift in (0, first_offset)
    )
    position = (F.col("start") + F.col("at")).alias("start")
    ranked = rank_pairs(
        suffixes.select(
            "anchor",
            *_TEXT_KEY_COLUMNS,
            position,
            left.alias("left"),
            right.alias("right"),
        )
    )
    for offset in remaining_offsets:
        offset_window = (
            Window.partitionBy("anchor", *_TEXT_KEY_COLUMNS)
            .orderBy("start")
            .rangeBetween(offset, offset)
        )
        left = F.col("rank").alias("left")
        right = F.max("rank").over(offset_window).alias("right")
        ranked = rank_pairs(
            ranked.select("anchor", *_TEXT_KEY_COLUMNS, "start", left, right).filter(
                "right IS NOT NULL"
            )
        )
    return ranked.filter("doc_id > first_doc").select(
        *_TEXT_KEY_COLUMNS, "start", F.lit(1).alias("windows")
    )


def _required_suffix_positions(offsets: list[int]) -> Column:
    """Return the positions in a fragment whose ranks are needed to rank its ``windows``."""
    shifts = {0}
    for offset in offsets:
        shifts |= {shift + offset for shift in shifts}
    positions_by_window_count = [
        sorted({w + s for w in range(n + 1) for s in shifts})
        for n in range(MAX_FRAGMENT_WINDOWS)
    ]
    return F.element_at(
        F.from_json(F.lit(str(positions_by_window_count)), "array<array<int>>"),
        F.col("windows"),
    )


def _rank_within_partitions(pairs: DataFrame) -> DataFrame:
    """Return suffixes whose pair occurs in multiple documents, with the pair's ``rank`` and ``first_doc``."""
    rank_window = Window.partitionBy("anchor").orderBy("left", "right")
    same_pair_window = rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    ranked = pairs.withColumns(
        {
            "rank": F.dense_rank().over(rank_window),
            "first_doc": F.min("doc_id").over(same_pair_window),
            "last_doc": F.max("doc_id").over(same_pair_window),
        }
    )
    return ranked.filter("first_doc < last_doc")


def _rank_across_partitions(scratch: Scratch, pairs: DataFrame) -> DataFrame:
    """Rank pairs like ``_rank_within_partitions``, using an aggregation and a salted join to handle skew."""
    pairs = scratch.materialize(
        pairs.select(
            "anchor",
            *_TEXT_KEY_COLUMNS,
            "start",
            F.struct("left", "right").alias("pair"),
        )
    )
    doc_id_ranges = pairs.groupBy("pair").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    shared_pairs = doc_id_ranges.filter("first_doc < last_doc").sortWithinPartitions(
        "pair"
    )
    ranks = scratch.materialize(
        shared_pairs.select(
            "pair", "first_doc", F.monotonically_increasing_id().alias("rank")
        )
    )
    return join_lookup_tables(
        pairs, {"pair": ranks}, spread_by=["doc_id", "start"]
    ).filter("rank IS NOT NULL")


def _remove_byte_ranges(text: Column, spans: Column) -> Column:
    """Return ``text`` without the given byte spans, which must be sorted."""

    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.array_join(let(text, extract_gaps), "").cast("binary")
