"""Predefined corpus jobs with the signature ``job(spark, folder)``, each returning a report.

A corpus folder contains the Parquet tables ``documents``, ``pages`` and ``benchmark``. Reports replace
long outputs with digests, making it cheap to compare two runs or two implementations.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import bpe
from starwright.llm.batches import Columns
from starwright.llm.corpus import read_corpus_table
from starwright.llm.decontamination import find_contamination
from starwright.llm.html_extraction import extract_main_text
from starwright.llm.minhash import Similarity
from starwright.llm.near_duplicates import group_near_duplicates
from starwright.llm.pii import PATTERN_KINDS, detect_pii
from starwright.llm.quality_rules import evaluate_documents
from starwright.llm.repeated_passages import remove_repeated_passages
from starwright.llm.secret_scan import PATTERNS, find_secrets
from starwright.llm.token_shards import write_token_shards
from starwright.llm.tokenizing import open_tokenizer
from starwright.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=4, percent=80)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched items."""
    contamination = find_contamination(
        _documents(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("items").alias("n_items"),
        _sha256(
            F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
        ).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(
        read_corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    return encode_documents(_documents(spark, folder)).drop("ids")


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return the ``bpe_round_trip`` report for ``docs``, with the token ``ids`` as the last column."""
    return bpe.encode_and_decode(
        docs.select("doc_id", "text"), open_tokenizer(TOKENIZER_FILE)
    ).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
        "ids",
    )


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credentials in each document: counts and a digest of the regex matches, plus all spans."""
    return _span_report(
        find_secrets(_documents(spark, folder)), "secrets", list(PATTERNS)
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the regex matches, plus all spans."""
    return _span_report(
        detect_pii(_documents(spark, folder)), "pii", list(PATTERN_KINDS)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's metrics, whether it is too short or repetitive, and whether it and its host pass."""
    return evaluate_documents(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_blocked",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the bytes removed from each document as duplicates of earlier documents, and a digest of the rest."""
    return remove_repeated_passages(_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group and whether it is kept as the group's representative."""
    return group_near_duplicates(
        _documents(spark, folder), NEAR_DUPLICATE_SIMILARITY
    ).drop("text_hash")


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards, then read back each document's position, length and checksum."""
    shards = write_token_shards(
        _documents(spark, folder),
        new_scratch_path(spark),
        open_tokenizer(TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return shards.describe_documents(
        _lengths_and_checksums, "n_tokens long, ids_crc32 long"
    )


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _array_size(array: str | Column) -> Column:
    return F.size(array).cast("long")


def _sha256(value: str | Column) -> Column:
    return F.sha2(value, 256)


def _span_report(
    detections: DataFrame, spans_col: str, pattern_kinds: list[str]
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: str | Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in pattern_kinds),
        _sha256(format_spans(filter_spans(*pattern_kinds))).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    )


def _lengths_and_checksums(ids: pa.ListArray) -> Columns:
    values = ids.values.to_numpy().view("<u4")
    return [
        ids.value_lengths(),
        [
            zlib.crc32(values[start:end])
            for start, end in pairwise(ids.offsets.to_pylist())
        ],
    ]
