"""Incrementally maintain token totals by source, language and tokenizer version using signed deltas.

A ledger stores signed counts that sum to each document's current contribution. Each change batch
tokenizes only its own texts, retracts its documents' previous counts, appends the net deltas to the
ledger and adds them to the totals. The ledger, totals and batch id are published atomically, so a
batch that is replayed, or retried after a partial failure, is counted exactly once.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.batches import (
    Columns,
    map_column,
    cache_on_workers,
    build_list_array,
)
from starwright.llm.tokenizing import CACHED_SLICE_SIZE, TokenizerFile, library_encoder
from starwright.operators.sizing import local_table, prefilter_for_join
from starwright.sources.scratch import Scratch
from starwright.sources.store import open_snapshot, publish

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")


class TokenRollup:
    """Token totals stored at a location. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location

    def commit(
        self, batch_id: str, changes: DataFrame, tokenizers: Sequence[TokenizerFile]
    ) -> bool:
        """Apply a change batch idempotently. Returns True if applied, or False if ``batch_id`` was already committed.

        ``changes`` has ``doc_id``, ``source``, ``lang``, ``text`` and ``deleted``. A delete needs only the id,
        retracts the document for every tokenizer version, and is a no-op for unknown ids. Any other row
        upserts its document for the given versions and leaves its counts for other versions unchanged.

        Null text has zero tokens, and a null source or language forms its own group. Rows with a null id are ignored,
        since they could never be updated. For duplicate ids in a batch, a delete takes precedence, then the longest text.
        """
        current_batch = local_table(self._spark, [(batch_id,)], "batch_id string")
        snapshot = open_snapshot(self._spark, self._location)
        committed_batches = snapshot.read_or("batches", current_batch)
        if not committed_batches.filter(F.col("batch_id") == batch_id).isEmpty():
            return False
        with Scratch(self._spark) as scratch, publish(
            self._spark, self._location
        ) as run:
            doc_counts = scratch.materialize(_count_tokens_per_doc(changes, tokenizers))
            deltas = _build_ledger_entries(doc_counts, tokenizers)
            if "ledger" in snapshot.tables:
                retractions = _build_retractions(
                    snapshot.read("ledger"), doc_counts, tokenizers
                )
                deltas = scratch.materialize(
                    _sum_signed_entries(
                        deltas.unionByName(retractions), "doc_id", *GROUP_COLUMNS
                    )
                )
            run.append_rows("ledger", _range_partition_by_doc_id(deltas))
            measure_deltas = deltas.select(*GROUP_COLUMNS, *MEASURES)
            run.replace_table(
                "totals",
                _sum_signed_entries(
                    snapshot.read_or("totals", measure_deltas).unionByName(
                        measure_deltas
                    ),
                    *GROUP_COLUMNS,
                ),
            )
            run.replace_table(
                "batches", committed_batches.union(current_batch).coalesce(1)
            )
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_tokens`` and ``n_bytes`` per non-empty (``source``, ``lang``, ``tokenizer``) group."""
        return open_snapshot(self._spark, self._location).read("totals")

    def compact(self) -> None:
        """Compact the ledger to one row per active document and tokenizer version. Totals are unchanged."""
        with publish(self._spark, self._location) as run:
            run.replace_table(
                "ledger",
                _range_partition_by_doc_id(
                    _sum_signed_entries(
                        run.current.read("ledger"), "doc_id", *GROUP_COLUMNS
                    )
                ),
            )


def _count_tokens_per_doc(
    changes: DataFrame, tokenizers: Sequence[TokenizerFile]
) -> DataFrame:
    """Return one row per document with its token ``counts`` per tokenizer. Tokenizes first to avoid shuffling text."""
    encoders = [
        cache_on_workers(changes.sparkSession, library_encoder(tokenizer))
        for tokenizer in tokenizers
    ]

    def count_tokens(texts: pa.Array) -> Columns:
        counts = np.stack(
            [np.diff(encoder(texts).offsets.to_numpy()) for encoder in encoders], axis=1
        )
        return [
            build_list_array(np.arange(len(texts) + 1) * len(encoders), counts.ravel())
        ]

    is_deleted = F.coalesce("deleted", F.lit(False))
    text = F.coalesce(F.when(~is_deleted, F.col("text")), F.lit(""))
    valid_changes = changes.filter(F.col("doc_id").isNotNull()).select(
        "doc_id",
        is_deleted.alias("deleted"),
        F.octet_length(text).alias("n_bytes"),
        "source",
        "lang",
        text.alias("text"),
    )
    changes_with_counts = map_column(
        valid_changes, "text", count_tokens, "counts array<long>", CACHED_SLICE_SIZE
    )
    preferred_row = F.max(F.struct("deleted", "n_bytes", "counts", "source", "lang"))
    return (
        changes_with_counts.groupBy("doc_id")
        .agg(preferred_row.alias("row"))
        .select("doc_id", "row.*")
    )


def _build_ledger_entries(
    doc_counts: DataFrame, tokenizers: Sequence[TokenizerFile]
) -> DataFrame:
    versions = F.lit([tokenizer.version for tokenizer in tokenizers])
    counts_by_version = F.explode(F.map_from_arrays(versions, "counts")).alias(
        "tokenizer", "n_tokens"
    )
    entries = (
        doc_counts.filter("NOT deleted")
        .select("*", counts_by_version)
        .withColumn("n_docs", F.lit(1))
    )
    return entries.select(
        "doc_id", *GROUP_COLUMNS, *(F.col(measure).cast("long") for measure in MEASURES)
    )


def _build_retractions(
    ledger: DataFrame, doc_counts: DataFrame, tokenizers: Sequence[TokenizerFile]
) -> DataFrame:
    """Negate the ledger entries that the batch supersedes. Files outside its ``doc_id`` range are skipped."""
    min_doc_id, max_doc_id = doc_counts.agg(F.min("doc_id"), F.max("doc_id")).first()
    entries = prefilter_for_join(
        ledger.filter(F.col("doc_id").between(F.lit(min_doc_id), F.lit(max_doc_id))),
        doc_counts,
        "doc_id",
    )
    is_superseded = F.col("deleted") | F.col("tokenizer").isin(
        [tokenizer.version for tokenizer in tokenizers]
    )
    entries = entries.join(doc_counts.select("doc_id", "deleted"), "doc_id").filter(
        is_superseded
    )
    return entries.select(
        "doc_id",
        *GROUP_COLUMNS,
        *((-F.col(measure)).alias(measure) for measure in MEASURES),
    )


def _sum_signed_entries(entries: DataFrame, *group_keys: str) -> DataFrame:
    """Sum signed entries by ``group_keys``, dropping groups whose measures are all zero."""
    sums = entries.groupBy(*group_keys).agg(
        *(F.sum(measure).alias(measure) for measure in MEASURES)
    )
    return sums.filter(" OR ".join(f"{measure} != 0" for measure in MEASURES))


def _range_partition_by_doc_id(entries: DataFrame) -> DataFrame:
    return entries.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
