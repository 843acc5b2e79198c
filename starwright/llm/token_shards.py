"""Store a corpus as searchable shards of a single token id stream, ordered by ``doc_id``.

Each shard is a single-row Parquet file containing a compressed wavelet matrix of complete documents,
along with their ids and lengths. Spark writes the files, so any file system is supported and task
retries leave no orphaned files. A small ``index`` table records each shard's start position in the
stream. Tokens are read, counted and located directly from the matrices; no uncompressed copy is stored.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.batches import (
    SLICE_SIZE,
    Batches,
    Columns,
    lengths_to_offsets,
    cache_on_workers,
    build_list_array,
    map_batches,
    chunk_ranges_by_weight,
    slice_batches,
)
from starwright.llm.corpus import MAX_BROADCAST_KEYS
from starwright.llm.tokenizing import CACHED_SLICE_SIZE, TokenizerFile, library_encoder
from starwright.llm.wavelet import WaveletMatrix
from starwright.operators.numbering import running_total
from starwright.operators.sizing import fits_broadcast
from starwright.sources.store import TableLayout, open_snapshot, publish

SHARD_TOKENS = 2**22

_SHARD_SCHEMA = "doc_ids array<long>, lengths array<long>, n_tokens long, matrix binary"
_ONE_FILE_PER_SHARD = TableLayout(
    options={
        "maxRecordsPerFile": "1",
        "compression": "uncompressed",
        "parquet.enable.dictionary": "false",
    }
)


def write_token_shards(
    docs: DataFrame,
    location: str,
    tokenizer: TokenizerFile,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize ``docs`` (``doc_id``, ``text``), append ``end_id`` to each, and publish the shards at ``location``.

    A shard is flushed after the document that brings it to at least ``shard_tokens`` tokens. Null or empty text
    encodes to just ``end_id``. Null ids sort first, and rows with duplicate ids are all written, ordered by text hash.
    Readers continue to see the previous shards until all new ones are written.
    """
    encoder = cache_on_workers(docs.sparkSession, library_encoder(tokenizer))

    def build_shards(batches: Batches) -> Iterator[Columns]:
        chunks, remaining_capacity = [], shard_tokens
        for batch in slice_batches(batches, "text", CACHED_SLICE_SIZE):
            token_ids = encoder(batch["text"])
            doc_ids = batch["doc_id"].to_pylist()
            offsets = token_ids.offsets.to_numpy()
            tokens = np.insert(token_ids.values.to_numpy(), offsets[1:], end_id)
            lengths = np.diff(offsets) + 1
            while doc_ids:
                num_docs = np.searchsorted(np.cumsum(lengths), remaining_capacity) + 1
                num_tokens = lengths[:num_docs].sum()
                chunks.append(
                    (doc_ids[:num_docs], lengths[:num_docs], tokens[:num_tokens])
                )
                doc_ids = doc_ids[num_docs:]
                lengths = lengths[num_docs:]
                tokens = tokens[num_tokens:]
                remaining_capacity = remaining_capacity - num_tokens
                if remaining_capacity <= 0:
                    yield _build_shard_row(chunks)
                    chunks, remaining_capacity = [], shard_tokens
        if chunks:
            yield _build_shard_row(chunks)

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = map_batches(sorted_docs, build_shards, _SHARD_SCHEMA)
    with publish(docs.sparkSession, location) as run:
        run.replace_table(
            "shards",
            shards.withColumn("shard", F.monotonically_increasing_id()),
            _ONE_FILE_PER_SHARD,
        )
        shard_sizes = run.current.read("shards").select("shard", "n_tokens")
        shard_ends = running_total(shard_sizes, "shard", F.col("n_tokens"), "end")
        run.replace_table(
            "index", shard_ends.selectExpr("shard", "end - n_tokens AS start", "end")
        )
        run.notes.update(tokenizer=tokenizer.version, end_id=end_id)
    return TokenShards(docs.sparkSession, location)


@dataclass(frozen=True)
class _Shard:
    """A shard deserialized within a task. Document ``d`` occupies matrix positions ``bounds[d]:bounds[d + 1]``."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


class TokenShards:
    """Reader for the shards published at a location. Positions are zero-based offsets into the full token stream."""

    def __init__(self, spark: SparkSession, location: str):
        self._snapshot = open_snapshot(spark, location)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position and token ``ids``, including the end id."""
        return self.describe_documents(lambda token_ids: [token_ids], "ids array<int>")

    def describe_documents(
        self, describe_fn: Callable[[pa.ListArray], Columns], schema: str
    ) -> DataFrame:
        """Like ``documents``, but replace ``ids`` with columns from ``describe_fn``. Token ids stay in the reading task."""

        def decode_documents(shard: _Shard) -> Iterator[Columns]:
            tokens = shard.matrix.values()
            for start_doc, end_doc in chunk_ranges_by_weight(
                np.diff(shard.bounds), SLICE_SIZE
            ):
                offsets = shard.bounds[start_doc : end_doc + 1]
                token_ids = build_list_array(
                    offsets - offsets[0],
                    tokens[offsets[0] : offsets[-1]].astype(np.int32),
                )
                yield shard.doc_ids[start_doc:end_doc], shard.start + offsets[
                    :-1
                ], *describe_fn(token_ids)

        return self._map_shards(decode_documents, f"doc_id long, start long, {schema}")

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, end)``. Only overlapping shards are deserialized."""

        def read_range(shard: _Shard) -> Iterator[Columns]:
            positions = np.arange(
                max(start, shard.start), min(end, shard.start + len(shard.matrix))
            )
            yield positions, shard.matrix.access(positions - shard.start)

        overlapping_shards = self._snapshot.read("index").filter(
            (F.col("start") < end) & (F.col("end") > start)
        )
        min_shard, max_shard = overlapping_shards.agg(
            F.min("shard"), F.max("shard")
        ).first()
        return self._map_shards(
            read_range,
            "position long, token int",
            F.col("shard").between(F.lit(min_shard), F.lit(max_shard)),
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token``, using two rank queries per bit plane and shard."""
        tokens = sorted(set(tokens))

        def count_in_shard(shard: _Shard) -> Iterator[Columns]:
            yield tokens, [shard.matrix.count(token) for token in tokens]

        shard_counts = self._map_shards(count_in_shard, "token int, occurrences long")
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and its ``offset`` within that document."""

        def find_in_shard(shard: _Shard) -> Iterator[Columns]:
            positions = shard.matrix.occurrences(token)
            doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
            yield shard.start + positions, shard.doc_ids.take(
                doc_indices
            ), positions - shard.bounds[doc_indices]

        return self._map_shards(
            find_in_shard, "position long, doc_id long, offset long"
        )

    def _map_shards(
        self,
        shard_fn: Callable[[_Shard], Iterator[Columns]],
        schema: str,
        shard_filter="true",
    ) -> DataFrame:
        def process_batches(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                for start, doc_ids, lengths, matrix_bytes in zip(*batch.columns):
                    offsets = lengths_to_offsets(lengths.values.to_numpy())
                    matrix = WaveletMatrix.from_bytes(matrix_bytes.as_py())
                    yield from shard_fn(
                        _Shard(start.as_py(), doc_ids.values, offsets, matrix)
                    )

        shards, index = (
            self._snapshot.read(table).filter(shard_filter)
            for table in ("shards", "index")
        )
        if fits_broadcast(index, MAX_BROADCAST_KEYS):
            index = F.broadcast(index)
        return map_batches(
            shards.join(index, "shard").select("start", "doc_ids", "lengths", "matrix"),
            process_batches,
            schema,
        )


def _build_shard_row(chunks: list[tuple[list, np.ndarray, np.ndarray]]) -> Columns:
    """Build a single shard row from chunks of (document ids, lengths, tokens)."""
    doc_ids, lengths, tokens = zip(*chunks)
    matrix = WaveletMatrix.of(np.concatenate(tokens))
    return [
        [sum(doc_ids, [])],
        [np.concatenate(lengths, dtype=np.int64)],
        [len(matrix)],
        [matrix.to_bytes()],
    ]
