"""Selection of candidate corpus fragments for suffix ranking.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash, so equal windows
have equal anchors. Consecutive windows with the same anchor form a fragment. A fragment whose anchor is in
no other document cannot be a duplicate, and equal fragments need only one representative, taken from the
first document. Representatives that share an anchor across documents are marked CONTESTED.

Fragments are shuffled without their text, in compressed blocks, at about 16 bytes each. To limit skew, each
task deduplicates locally first, so a batch forwards even a very common anchor for only one document.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from starwright.llm.batches import (
    Batches,
    Columns,
    group_start_mask,
    map_batches,
    mix64,
    slice_batches,
    utf8_bytes,
    rebatch_by_key,
)

UNIQUE, COPY, CONTESTED = range(3)

MIN_WINDOW_BYTES = 16
MAX_FRAGMENT_WINDOWS = 19
FRAGMENTS_PER_BUCKET = 2**19

_BATCH_BYTES = 2**22
_CACHE_BLOCK_BYTES = 2**16
_POSITION_MASK = np.uint64(2**32 - 1)
_FRAGMENT_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("text_hash", "<i8"),
        ("start", "<i4"),
        ("windows", "i1"),
        ("state", "i1"),
        ("anchor", "<i4"),
        ("content", "<u8"),
    ]
)


def find_shared_fragments(docs: DataFrame, length: int, total_bytes: int) -> DataFrame:
    """Return the fragments of ``docs`` (``doc_id``, ``text_hash``, ``text``) whose ``state`` is COPY or CONTESTED.

    A fragment covers ``windows`` consecutive windows of ``length`` bytes from ``start``, all sharing one ``anchor``.
    Two fragments are treated as equal if both their 64-bit content hashes and their anchor hashes match.
    """
    estimated_fragments = 2 * total_bytes // (_max_anchor_offset(length) + 2)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(estimated_fragments // FRAGMENTS_PER_BUCKET, 4 * num_partitions)

    def partition_fragments(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", _BATCH_BYTES):
            parts = [
                _extract_fragments(part, length)
                for part in slice_batches([batch], "text", _CACHE_BLOCK_BYTES)
            ]
            fragments, anchor_hashes = map(np.concatenate, zip(*parts))
            bucket_ids = (
                _compute_partition_hashes(fragments, anchor_hashes) >> 32
            ) % num_buckets
            order = np.argsort(
                bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
            )
            starts, fragments = np.flatnonzero(
                group_start_mask(bucket_ids[order])
            ), fragments.take(order)
            yield bucket_ids[order[starts]], [
                _pack(fragments[a:b]) for a, b in pairwise([*starts, len(order)])
            ]

    def classify_fragments(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_key(slice_batches(batches, "block"), "bucket"):
            fragments = np.concatenate(
                [_unpack(block) for block in batch["block"].to_pylist()]
            ).view(_FRAGMENT_DTYPE)
            _mark_duplicate_fragments(fragments, fragments["anchor"].copy())
            shared = fragments.compress(fragments["state"] != UNIQUE)
            yield [shared[name].copy() for name in _FRAGMENT_DTYPE.names[:-1]]

    blocks = (
        map_batches(docs, partition_fragments, "bucket long, block binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return map_batches(
        blocks,
        classify_fragments,
        "doc_id long, text_hash long, start int, windows int, state byte, anchor int",
    )


def _max_anchor_offset(length: int) -> int:
    """Return the window length minus the anchor length, in bytes."""
    return min(MAX_FRAGMENT_WINDOWS - 1, length // 2)


def _extract_fragments(
    batch: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fragments in a batch of texts and their full 64-bit anchor hashes."""
    data, bounds = utf8_bytes(batch["text"])
    num_windows = len(data) - length + 1
    max_offset = _max_anchor_offset(length)
    if num_windows <= 0:
        return np.empty(0, _FRAGMENT_DTYPE), np.empty(0, np.uint64)
    sliding_u64 = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    hashes = np.zeros(num_windows + max_offset, np.uint64)
    for offset in range(0, length - max_offset, 8):
        hashes += sliding_u64[min(offset, length - max_offset - 8) :][: len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)

    minimizers = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width = 0
    while width < max_offset:
        step = min(width + 1, max_offset - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    is_start = group_start_mask(minimizers)
    split_points = np.concatenate([bounds, bounds - length + 1])
    is_start[split_points[(split_points >= 0) & (split_points < num_windows)]] = True
    starts = np.flatnonzero(is_start)
    window_counts, rows = (
        np.diff(starts, append=num_windows),
        np.searchsorted(bounds, starts, "right") - 1,
    )
    in_bounds = starts + length <= bounds[rows + 1]
    starts, window_counts, rows = (
        starts[in_bounds],
        window_counts[in_bounds],
        rows[in_bounds],
    )

    content_hashes = mix64(window_counts.astype(np.uint64))
    for offset in range(0, length + max_offset, 8):
        content_hashes = mix64(
            content_hashes
            ^ sliding_u64[starts + np.minimum(offset, window_counts + length - 9)]
        )
    anchor_hashes = mix64(
        hashes[(minimizers[starts] & _POSITION_MASK).astype(np.int64)]
    )
    doc_id, text_hash = (
        batch[name].to_numpy()[rows] for name in ("doc_id", "text_hash")
    )
    columns = [
        doc_id,
        text_hash,
        starts - bounds[rows],
        window_counts,
        np.full(len(rows), UNIQUE),
        anchor_hashes,
        content_hashes,
    ]
    return (
        np.asarray(np.rec.fromarrays(columns, _FRAGMENT_DTYPE)).view(_FRAGMENT_DTYPE),
        anchor_hashes,
    )


def _mark_duplicate_fragments(fragments: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Mark COPY and CONTESTED fragments in place. Return the indices of all but the first fragment per anchor."""
    order = np.argsort(anchors)
    is_start = group_start_mask(anchors[order])
    order = order[~(is_start & np.roll(is_start, -1))]
    order = order[fragments["state"][order] != COPY]
    if not len(order):
        return order
    order = order[
        np.lexsort(
            (fragments["doc_id"][order], fragments["content"][order], anchors[order])
        )
    ]
    shared = fragments.take(order)

    is_new_anchor = group_start_mask(anchors[order])
    is_new_content = group_start_mask(anchors[order], shared["content"])
    first_doc_id = shared["doc_id"][is_new_content][np.cumsum(is_new_content) - 1]
    has_conflict = (group_start_mask(first_doc_id) & ~is_new_anchor) | (
        shared["state"] == CONTESTED
    )
    is_contested = np.logical_or.reduceat(has_conflict, np.flatnonzero(is_new_anchor))[
        np.cumsum(is_new_anchor) - 1
    ]
    fragments["state"][order] = np.select(
        [shared["doc_id"] > first_doc_id, is_contested], [COPY, CONTESTED], UNIQUE
    )
    return order[~is_new_anchor]


def _compute_partition_hashes(fragments: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Mark a batch's duplicates and return partition hashes: by anchor, or by content for locally resolved fragments."""
    indices = _mark_duplicate_fragments(fragments, anchors)
    indices = indices[fragments["state"][indices] != UNIQUE]
    resolved = fragments.take(indices)
    hashes = anchors.copy()
    hashes[indices] = mix64(
        resolved["content"]
        + (resolved["doc_id"] * (resolved["state"] == COPY)).view(np.uint64)
    )
    return hashes


def _pack(fragments: np.ndarray) -> bytes:
    """Compress the records, transposing their bytes so that the high bytes of ids and positions form long runs."""
    return zstandard.compress(
        fragments.view(np.uint8).reshape(-1, _FRAGMENT_DTYPE.itemsize).T.tobytes(), 1
    )


def _unpack(block: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(block), np.uint8)
        .reshape(_FRAGMENT_DTYPE.itemsize, -1)
        .T.ravel()
    )
