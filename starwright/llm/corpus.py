"""Helpers for reading corpus tables and joining per-document results back to their documents."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.sizing import fits_broadcast
from starwright.sources.scratch import Scratch
from starwright.sources.tables import table_path

MAX_BROADCAST_KEYS = 5_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a Parquet table, such as ``documents``, ``pages`` or ``benchmark``, from a corpus directory."""
    return spark.read.parquet(table_path(corpus_dir, table_name))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Yield scratch space for a multi-step job, with shuffle files cleaned up as soon as each step finishes."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows with the same ``doc_id`` but different content."""
    return F.xxhash64("text").alias("text_hash")


def document_join_condition(left: str, right: str) -> Column:
    """Build a join condition for two table aliases on ``doc_id`` (null-safe) and ``text_hash``."""
    return F.expr(
        f"{left}.doc_id <=> {right}.doc_id AND {left}.text_hash = {right}.text_hash"
    )


def anti_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return documents with no match in ``doc_keys`` on ``doc_id`` and ``text_hash``, keeping all columns."""
    return _join_document_keys(docs, doc_keys, "left_anti")


def semi_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return documents with a match in ``doc_keys`` on ``doc_id`` and ``text_hash``, keeping all columns."""
    return _join_document_keys(docs, doc_keys, "left_semi")


def _join_document_keys(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Join documents to ``doc_keys`` on ``doc_id`` and ``text_hash``.

    Eagerly checks the size of the keys and broadcasts them if they fit, to avoid shuffling document text.
    """
    join_keys = doc_keys.select("doc_id", "text_hash")
    if fits_broadcast(join_keys, MAX_BROADCAST_KEYS):
        join_keys = F.broadcast(join_keys)
    join_condition = F.expr(
        "docs.doc_id <=> keys.doc_id AND xxhash64(docs.text) = keys.text_hash"
    )
    return docs.alias("docs").join(join_keys.alias("keys"), join_condition, how)
