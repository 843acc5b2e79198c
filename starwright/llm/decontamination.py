"""Benchmark contamination detection using a prefix-filtered set containment join.

Each window of a benchmark item is a set of word shingles at fixed offsets, ordered by corpus frequency.
A passage that contains the whole set must contain its first element, so the prefix is just the rarest
shingle, which serves as the join key against the corpus. Length and position filters then prune windows
that cannot fit, and the remaining candidates are verified by exact word comparison.

The corpus is scanned twice and never shuffled: a bounded-size Bloom filter limits the scan output to
shingles that may occur in the benchmark. The benchmark itself can be of any size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.batches import (
    Batches,
    Columns,
    lengths_to_offsets,
    map_column,
    build_list_array,
    map_batches,
    ranges,
    slice_batches,
)
from starwright.llm.corpus import (
    document_join_condition,
    text_hash,
    anti_join_documents,
)
from starwright.llm.expressions import total_span_length, merge_spans
from starwright.llm.words import NOT_ALPHANUMERIC, Words
from starwright.operators.skew import join_lookup_tables
from starwright.sources.scratch import Scratch, materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 4
CONTAMINATED_PERCENT = 5

# Caps the filter at 32 MB. More false positives send more shingles to the join but never change the result.
MAX_FILTER_CELLS = 2**22
_FILTER_BIT_SHIFTS = (46, 52, 58)

_PROBE_SCHEMA = "n_words long, probes array<struct<shingle: long, position: int, before: int, context: array<string>>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Measure the overlap of each row of ``docs`` (``doc_id``, ``text``) with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if shorter. Returns ``doc_id``, ``text_hash``,
    ``n_words``, the word ``spans`` covered by matching windows, the matched word count ``n_hit``, the sorted ids
    of matched ``items``, and ``contaminated``: whether ``n_hit`` is nonzero and at least ``percent``% of ``n_words``.

    Null or empty text has no words in either input. Items with a null id count as matches but are not listed.
    Each row of ``docs`` is evaluated on its own text, even if its id is null or duplicated.
    """
    with Scratch(docs.sparkSession) as scratch:
        windows = scratch.materialize(_build_benchmark_windows(benchmark, window_words))
        sizes = [
            size
            for (size,) in windows.selectExpr(f"least(size(words), {SHINGLE_WORDS})")
            .distinct()
            .collect()
        ]
        prefixes = scratch.materialize(_select_rarest_shingles(windows, docs, sizes))
        probe = partial(_probe_texts, ShingleFilter.of(prefixes), sizes, window_words)
        probed = scratch.materialize(
            map_column(
                docs.select("doc_id", text_hash(), "text"), "text", probe, _PROBE_SCHEMA
            )
        )
        hits = _aggregate_matches(
            scratch.materialize(_find_window_matches(probed, prefixes)), windows
        )
        result = materialize(
            probed.alias("docs")
            .join(hits.alias("hits"), document_join_condition("docs", "hits"), "left")
            .select(
                "docs.doc_id",
                "docs.text_hash",
                "n_words",
                merge_spans(F.col("spans")).alias("spans"),
                F.coalesce(F.sort_array("items"), F.array()).alias("items"),
            )
        )
    n_hit = F.col("n_hit")
    result = result.withColumn("n_hit", total_span_length(F.col("spans")))
    return result.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags as contaminated, preserving all columns."""
    return anti_join_documents(
        docs, find_contamination(docs, benchmark, **options).filter("contaminated")
    )


@dataclass(frozen=True)
class ShingleFilter:
    """A blocked Bloom filter: a hash's low bits select a 64-bit cell, and its high bits select three bits in it."""

    cells: np.ndarray

    @classmethod
    def of(cls, shingles: DataFrame) -> "ShingleFilter":
        """Build a filter from the ``shingle`` column, collecting at most one row per cell."""
        num_cells = min(1 << (4 * shingles.count()).bit_length(), MAX_FILTER_CELLS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in _FILTER_BIT_SHIFTS
        )
        cell_masks = (
            shingles.groupBy(F.pmod("shingle", F.lit(num_cells)))
            .agg(F.bit_or(F.expr(mask_sql)))
            .toArrow()
        )
        cells = np.zeros(num_cells, np.int64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(cells.view(np.uint64))

    def passing(self, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the ``size``-word shingles that may be in the filter."""
        hashes = words.shingle_hashes(size)
        cells = self.cells[hashes.view(np.int64) & (len(self.cells) - 1)]
        positions = np.flatnonzero(cells)
        for shift in _FILTER_BIT_SHIFTS:
            positions = positions[
                (cells[positions] >> ((hashes[positions] >> shift) & 63)) & 1 == 1
            ]
        positions = positions[
            positions + size <= words.bounds[words.text_of(positions) + 1]
        ]
        return positions, hashes[positions].view(np.int64)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per item and window, with its ``words``, ordered ``shingles`` and a SHA-256 ``window`` key."""

    def extract_windows(texts: pa.Array) -> Columns:
        words = Words.split(texts, NOT_ALPHANUMERIC)
        window_counts = words.window_counts(window_words)
        starts = ranges(words.bounds[:-1], window_counts)
        lengths = np.repeat(np.minimum(words.counts, window_words), window_counts)
        shingle_counts = np.maximum(lengths - SHINGLE_WORDS + 1, 1)
        hashes = words.shingle_hashes(min(SHINGLE_WORDS, window_words)).view(np.int64)
        fields = [
            build_list_array(
                lengths_to_offsets(lengths), words.spelled(starts, lengths)
            ),
            build_list_array(
                lengths_to_offsets(shingle_counts),
                hashes[ranges(starts, shingle_counts)],
            ),
        ]
        return [
            build_list_array(
                lengths_to_offsets(window_counts),
                pa.StructArray.from_arrays(fields, ["words", "shingles"]),
            )
        ]

    schema = "windows array<struct<words: array<string>, shingles: array<long>>>"
    windows = map_column(
        benchmark.select("item_id", "text"), "text", extract_windows, schema
    )
    return windows.select("item_id", F.inline("windows")).withColumn(
        "window", F.unhex(F.sha2(F.to_json("words"), 256))
    )


def _select_rarest_shingles(
    windows: DataFrame, docs: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Select each distinct window's rarest ``shingle`` and its ``offset``, skipping those absent from the corpus."""
    distinct_windows = windows.drop("item_id").dropDuplicates(["window"])
    shingles = distinct_windows.select(
        "window", F.posexplode("shingles").alias("offset", "shingle")
    )
    bloom_filter = ShingleFilter.of(
        windows.select(F.explode("shingles").alias("shingle"))
    )

    def count_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            words = Words.split(batch["text"], NOT_ALPHANUMERIC)
            for size in sizes:
                yield np.unique(
                    bloom_filter.passing(words, size)[1], return_counts=True
                )

    partial_counts = map_batches(
        docs.select("text"), count_shingles, "shingle long, frequency long"
    )
    frequencies = partial_counts.groupBy("shingle").agg(
        F.sum("frequency").alias("frequency")
    )
    sort_key = F.struct(
        F.coalesce("frequency", F.lit(0)).alias("frequency"), "shingle", "offset"
    )
    rarest = (
        shingles.join(frequencies, "shingle", "left")
        .groupBy("window")
        .agg(F.min(sort_key).alias("rarest"))
    )
    candidates = rarest.filter("rarest.frequency > 0").join(distinct_windows, "window")
    return candidates.select("rarest.shingle", "rarest.offset", "window", "words")


def _probe_texts(
    wanted: ShingleFilter, sizes: Sequence[int], window_words: int, texts: pa.Array
) -> Columns:
    """Return each text's word count and the shingles that pass ``wanted``, with enough context to verify a window."""
    words = Words.split(texts, NOT_ALPHANUMERIC)
    candidates = [np.empty((4, 0), np.int64)]
    for size in sizes:
        positions, hashes = wanted.passing(words, size)
        max_length = window_words if size == SHINGLE_WORDS else size
        candidates.append(
            np.stack(
                [
                    positions,
                    hashes,
                    positions + size - max_length,
                    positions + max_length,
                ]
            )
        )
    candidates = np.hstack(candidates)
    positions, hashes, starts, ends = candidates[:, np.argsort(candidates[0])]
    text_indices = words.text_of(positions)
    starts = np.maximum(starts, words.bounds[text_indices])
    lengths = np.minimum(ends, words.bounds[text_indices + 1]) - starts
    context = build_list_array(
        lengths_to_offsets(lengths), words.spelled(starts, lengths)
    )
    probes = pa.StructArray.from_arrays(
        [hashes, positions - words.bounds[text_indices], positions - starts, context],
        ["shingle", "position", "before", "context"],
    )
    return [
        words.counts,
        build_list_array(np.searchsorted(positions, words.bounds), probes),
    ]


def _find_window_matches(probed: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Find every exact occurrence of a benchmark window in the probed documents."""
    probes = probed.select("doc_id", "text_hash", "n_words", F.inline("probes"))
    start = F.col("position") - F.col("offset")
    length = F.size("words")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    passage = F.when(
        in_bounds, F.slice("context", F.col("before") - F.col("offset") + 1, length)
    )
    return (
        join_lookup_tables(
            probes, {"shingle": prefixes}, spread_by=["doc_id", "position"]
        )
        .filter(passage == F.col("words"))
        .select(
            "doc_id",
            "text_hash",
            "window",
            start.alias("start"),
            (start + length).alias("end"),
        )
    )


def _aggregate_matches(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate the matched spans and benchmark item ids for each document with a match."""
    items = windows.select("window", "item_id").distinct()
    return (
        join_lookup_tables(matches, {"window": items}, spread_by=["doc_id", "start"])
        .groupBy("doc_id", "text_hash")
        .agg(
            F.collect_set(F.struct("start", "end")).alias("spans"),
            F.collect_set("item_id").alias("items"),
        )
    )
