"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory. All stages
except the last preserve the input columns. The first stage drops documents with null or empty text,
and the second removes duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.corpus import read_corpus_table
from starwright.llm.decontamination import drop_contaminated
from starwright.llm.near_duplicates import drop_near_duplicates
from starwright.llm.pii import redact_pii
from starwright.llm.quality_rules import drop_low_quality
from starwright.llm.queries import NEAR_DUPLICATE_SIMILARITY, encode_documents
from starwright.sources.scratch import Scratch, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a blocked source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and the decoded text."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
