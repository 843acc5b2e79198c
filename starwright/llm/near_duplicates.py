"""Near-duplicate detection: MinHash LSH candidate generation, Bayesian pruning and exact Jaccard verification.

Texts are first deduplicated by shingle set. Those whose signatures match on a band share an LSH
bucket. Each task compares the signatures within a bucket incrementally and prunes a pair as soon as
the posterior indicates that it is too dissimilar (BayesLSH; Satuluri and Parthasarathy, VLDB 2012).
Texts are fetched only for the remaining pairs, which are verified against their full shingle sets.

Candidate pairs are never materialized as rows. Work is split into tiles of bounded size, and each tile
returns only a spanning forest of its edges. Large buckets are split into blocks, and a first pass compares
pairs within each block. This connects a large cluster of near duplicates in linear time; only the members
outside that cluster then need to be compared across blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.batches import (
    Batches,
    Columns,
    group_start_mask,
    map_column,
    build_list_array,
    map_batches,
    chunk_ranges_by_weight,
    ranges,
    mix64,
    slice_batches,
    rebatch_by_key,
)
from starwright.llm.corpus import (
    semi_join_documents,
    text_hash,
    anti_join_documents,
    workspace,
)
from starwright.llm.minhash import DIGEST_DTYPE, Similarity
from starwright.llm.words import WHITE_SPACE, Words
from starwright.operators.components import connected_components
from starwright.operators.skew import salted_join
from starwright.sources.scratch import Scratch, materialize

TEXTS_PER_BLOCK = 1_000

# A text uses one unit of block capacity per this many shingles (at least one), so blocks hold fewer long texts.
_SHINGLES_PER_SLOT = 1_000
_PAIR_BATCH_SIZE = 2**18
_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


def group_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a connected component of near duplicates.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle counts as a
    single shingle. Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the component's
    smallest id) and ``kept`` (whether the row has that id). ``block_texts`` does not affect the result.

    Rows with no words or a null id are never matched and are kept. Rows that share an id are all
    returned, and are treated as one document that can match through any of their texts.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_hash(), "text")
    with workspace(docs.sparkSession) as scratch:
        sketched = map_column(
            texts,
            "text",
            similarity.sketch,
            "n_shingles long, fingerprint binary, signature binary",
        )
        sketches = scratch.materialize(sketched)
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        shingle_sets = scratch.materialize(_deduplicate_shingle_sets(valid_sketches))
        search = _LinkSearch(texts, shingle_sets, similarity, block_texts, scratch)
        components = search.components(
            _link_identical_sets(valid_sketches, shingle_sets, block_texts)
        )
        component_id = F.coalesce("component", "doc_id")
        return materialize(
            sketches.join(components, "doc_id", "left").select(
                *_DOCUMENT_KEY_COLUMNS,
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Remove near duplicates from ``docs``, preserving all columns. Rows are also deduplicated on id and text."""
    groups = group_near_duplicates(docs, similarity)
    dup_keys = materialize(
        groups.filter("kept")
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .count()
        .filter("count > 1")
        .select(*_DOCUMENT_KEY_COLUMNS)
    )
    unique_docs = anti_join_documents(
        docs, groups.filter("NOT kept").select(*_DOCUMENT_KEY_COLUMNS).union(dup_keys)
    )
    return (
        unique_docs
        if dup_keys.isEmpty()
        else unique_docs.union(
            semi_join_documents(docs, dup_keys).dropDuplicates(["doc_id", "text"])
        )
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return the lowest-id document for each shingle set, with the set's row count in ``holders``."""
    representative = F.min(
        F.struct(*_DOCUMENT_KEY_COLUMNS, "n_shingles", "signature")
    ).alias("first")
    shingle_sets = sketches.groupBy("fingerprint").agg(
        representative, F.count("*").alias("holders")
    )
    return shingle_sets.select("fingerprint", "holders", "first.*")


def _link_identical_sets(
    sketches: DataFrame, shingle_sets: DataFrame, block_texts: int
) -> DataFrame:
    duplicate_sets = shingle_sets.filter("holders > 1")
    salt_counts = duplicate_sets.select(
        "fingerprint", F.ceil(F.col("holders") / block_texts)
    )
    members = sketches.selectExpr("fingerprint", "doc_id AS b")
    edges = salted_join(
        members,
        duplicate_sets.selectExpr("fingerprint", "doc_id AS a"),
        salt_counts,
        spread_by=["b"],
    )
    return edges.filter("a != b").select("a", "b")


class _LinkSearch:
    """Finds near-duplicate edges between distinct shingle sets.

    A tile is a group of rows with the same ``tile`` id. If they all have the same ``side``, every pair is a
    candidate; otherwise only pairs across the two sides are. Pairs in the same ``component`` are skipped.
    """

    def __init__(
        self,
        texts: DataFrame,
        shingle_sets: DataFrame,
        similarity: Similarity,
        block_texts: int,
        scratch: Scratch,
    ):
        self._texts = texts
        self._sets = shingle_sets
        self._similarity = similarity
        self._block_texts = block_texts
        self._store = scratch.materialize

    def components(self, known_edges: DataFrame) -> DataFrame:
        """Return the ``component`` of each ``doc_id`` that has a known or newly found edge."""
        members = self._bucket_members()
        tile = F.xxhash64("bucket", _assign_block(F.col("blocks")))
        edges = self._links(
            members.withColumns(
                {"tile": tile, "side": F.lit(0), "component": F.col("doc_id")}
            )
        )
        components = connected_components(edges.union(known_edges))
        multi_block_members = members.filter("blocks > 1")
        if not multi_block_members.isEmpty():
            cross_block_edges = self._store(
                self._links(self._tiles_across_blocks(multi_block_members, components))
            )
            if not cross_block_edges.isEmpty():
                components = connected_components(
                    cross_block_edges.union(components.select("node", "component"))
                )
        return components.selectExpr("node AS doc_id", "component")

    def _bucket_members(self) -> DataFrame:
        """Return one row per set and ``band`` with a non-singleton ``bucket``, and its number of ``blocks``."""
        band_bytes = self._similarity.rows * DIGEST_DTYPE.itemsize
        weight = F.least(
            F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT),
            F.lit(max(self._block_texts // 2, 1)),
        )
        bands = self._sets.withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(self._similarity.bands - 1)))
        )
        bucket = F.xxhash64(
            "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
        )
        members = bands.select(
            *_DOCUMENT_KEY_COLUMNS,
            weight.alias("places"),
            "band",
            bucket.alias("bucket"),
        )
        buckets = members.groupBy("bucket").agg(
            F.count("*").alias("size"), F.sum("places").alias("places")
        )
        block_counts = self._store(
            buckets.filter("size > 1").select(
                "bucket", self._blocks(F.col("places")).alias("blocks")
            )
        )
        return self._store(
            salted_join(
                members, block_counts, block_counts, spread_by=["doc_id"]
            ).filter("blocks IS NOT NULL")
        )

    def _tiles_across_blocks(
        self, members: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Build tiles that pair each member outside its bucket's largest component with every other member."""
        labelled = members.join(
            components.selectExpr("node AS doc_id", "component"), "doc_id", "left"
        )
        members = self._store(
            labelled.withColumn("component", F.coalesce("component", "doc_id"))
        )
        component_weights = members.groupBy("bucket", "component").agg(
            F.sum("places").alias("places")
        )
        buckets = self._store(
            component_weights.groupBy("bucket").agg(
                F.max_by("component", "places").alias("largest"),
                self._blocks(F.sum("places") - F.max("places")).alias("outside"),
                self._blocks(F.max("places")).alias("inside"),
            )
        )
        n_outside, n_inside, block, other_block = map(
            F.col, ("outside", "inside", "own", "other")
        )
        members = salted_join(
            members,
            buckets,
            buckets.select("bucket", n_outside + n_inside),
            spread_by=["doc_id"],
        )
        in_largest = F.col("component") == F.col("largest")
        return (
            members.filter(n_outside > 0)
            .withColumn(
                "own",
                F.when(in_largest, n_outside + _assign_block(n_inside)).otherwise(
                    _assign_block(n_outside)
                ),
            )
            .withColumn(
                "other",
                F.explode(
                    F.sequence(
                        F.lit(0),
                        n_outside + F.when(in_largest, 0).otherwise(n_inside) - 1,
                    )
                ),
            )
            .withColumn(
                "tile",
                F.xxhash64(
                    "bucket",
                    F.least(block, other_block),
                    F.greatest(block, other_block),
                ),
            )
            .withColumn(
                "side",
                F.when(block == other_block, 0)
                .when(block < other_block, 1)
                .otherwise(2),
            )
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Prune and verify candidate pairs, returning the edges (``a``, ``b``) of each tile's spanning forest."""
        with_signatures = tiles.select(
            *_DOCUMENT_KEY_COLUMNS, "tile", "side", "band", "component"
        ).join(
            self._sets.select(*_DOCUMENT_KEY_COLUMNS, "signature"),
            _DOCUMENT_KEY_COLUMNS,
        )
        candidates = self._store(
            map_batches(
                with_signatures.repartition("tile").sortWithinPartitions(
                    "tile", "side", *_DOCUMENT_KEY_COLUMNS
                ),
                partial(_prune_candidate_pairs, self._similarity),
                "doc_id long, text_hash long, tile long, component long, slot int, partners array<int>",
            )
        )
        texts = semi_join_documents(
            self._texts, candidates.select(*_DOCUMENT_KEY_COLUMNS).distinct()
        ).dropDuplicates(_DOCUMENT_KEY_COLUMNS)
        with_texts = (
            candidates.join(texts, _DOCUMENT_KEY_COLUMNS)
            .repartition("tile")
            .sortWithinPartitions("tile", "slot")
        )
        return map_batches(
            with_texts,
            partial(_verify_candidate_pairs, self._similarity),
            "a long, b long",
        ).distinct()

    def _blocks(self, total_weight: Column) -> Column:
        return F.ceil(total_weight / self._block_texts)


def _assign_block(n_blocks: Column) -> Column:
    """Hash members to blocks. The hash includes the bucket, so different bands connect a cluster across blocks."""
    return F.pmod(F.xxhash64("bucket", "doc_id"), n_blocks)


def _prune_candidate_pairs(
    similarity: Similarity, batches: Batches
) -> Iterator[Columns]:
    """Prune pairs by signature and yield the remaining rows, with their tile ``slot`` and later ``partners``."""
    for batch in rebatch_by_key(slice_batches(batches, "signature"), "tile"):
        signatures = np.frombuffer(
            b"".join(batch["signature"].to_pylist()), DIGEST_DTYPE
        ).reshape(len(batch), -1)
        pairs = [
            similarity.plausible(signatures, *chunk)
            for chunk in _generate_candidate_pairs(batch, signatures, similarity)
        ]
        left, right = map(np.concatenate, zip(*pairs))
        is_candidate = np.zeros(len(batch), bool)
        is_candidate[left] = is_candidate[right] = True
        candidates = batch.filter(is_candidate)
        slots = np.zeros(len(batch), np.int32)
        slots[is_candidate] = np.arange(len(candidates)) - _tile_starts(candidates)
        partners = build_list_array(
            np.searchsorted(left, np.append(np.flatnonzero(is_candidate), len(batch))),
            slots[right],
        )
        yield [
            *candidates.select([*_DOCUMENT_KEY_COLUMNS, "tile", "component"]).columns,
            slots[is_candidate],
            partners,
        ]


def _generate_candidate_pairs(
    batch: pa.RecordBatch, signatures: np.ndarray, similarity: Similarity
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs of row indices in chunks. A pair is emitted only for its first matching band."""
    tile, side, band, component = (
        batch[name].to_numpy() for name in ("tile", "side", "band", "component")
    )
    band_keys = np.zeros((similarity.bands, len(batch)), np.uint64)
    for band_row in range(similarity.rows):
        band_keys = mix64(band_keys + signatures[:, band_row :: similarity.rows].T)
    rows = np.arange(len(batch))
    n_pairs = np.searchsorted(tile, tile, "right") - rows - 1
    for start, end in chunk_ranges_by_weight(n_pairs, _PAIR_BATCH_SIZE):
        left = np.repeat(rows[start:end], n_pairs[start:end])
        right = ranges(rows[start:end] + 1, n_pairs[start:end])
        mask = (component[left] != component[right]) & (
            (side[left] != side[right]) | (side[left] == 0)
        )
        for prev_band in range(band[start:end].max()):
            left, right = left[mask], right[mask]
            mask = (band_keys[prev_band][left] != band_keys[prev_band][right]) | (
                band[left] <= prev_band
            )
        yield left[mask], right[mask]


def _verify_candidate_pairs(
    similarity: Similarity, batches: Batches
) -> Iterator[Columns]:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected within the tile."""
    for batch in rebatch_by_key(slice_batches(batches, "text"), "tile"):
        shingles, offsets = _build_exact_shingle_sets(
            batch["text"], similarity.shingle_words
        )
        set_sizes = np.diff(offsets)
        in_row_set = np.zeros(shingles.max() + 1, bool)
        tile = batch["tile"].to_numpy()
        doc_ids = batch["doc_id"].to_numpy()
        tile_starts = _tile_starts(batch)
        tile_ends = np.searchsorted(tile, tile, "right")
        slots = batch["partners"].values.to_numpy()
        slot_offsets = batch["partners"].offsets.to_numpy()
        component = batch["component"].to_numpy().copy()
        edges = []
        for row in np.flatnonzero(np.diff(slot_offsets)):
            partners = (
                tile_starts[row] + slots[slot_offsets[row] : slot_offsets[row + 1]]
            )
            partners = partners[component[partners] != component[row]]
            if not len(partners):
                continue
            row_set = shingles[offsets[row] : offsets[row + 1]]
            partner_sizes = set_sizes[partners]
            in_row_set[row_set] = True
            is_shared = in_row_set[shingles[ranges(offsets[partners], partner_sizes)]]
            in_row_set[row_set] = False
            n_shared = np.add.reduceat(
                is_shared, np.cumsum(partner_sizes) - partner_sizes, dtype=np.int64
            )
            matches = partners[
                100 * n_shared
                >= similarity.percent * (len(row_set) + partner_sizes - n_shared)
            ]
            tile_components = component[tile_starts[row] : tile_ends[row]]
            for partner in matches.tolist():
                if component[partner] != component[row]:
                    tile_components[tile_components == component[partner]] = component[
                        row
                    ]
                    edges.append((doc_ids[row], doc_ids[partner]))
        yield list(np.array(edges, np.int64).reshape(-1, 2).T)


def _build_exact_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as a flat array of collision-free ids, with per-text offsets."""
    words = Words.split(texts, WHITE_SPACE)
    counts = words.window_counts(shingle_words)
    shingle_ids = words.shingle_numbers(shingle_words)[
        ranges(words.bounds[:-1], counts)
    ]
    packed_keys = np.sort(np.repeat(np.arange(len(texts)) << 32, counts) | shingle_ids)
    packed_keys = packed_keys[group_start_mask(packed_keys)]
    return packed_keys & (2**32 - 1), np.searchsorted(
        packed_keys, np.arange(len(texts) + 1) << 32
    )


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    """Return the start index of each row's tile."""
    tile = batch["tile"].to_numpy()
    return np.searchsorted(tile, tile)
