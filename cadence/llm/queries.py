"""The corpus operators as jobs over the tables in one folder.

Each job takes (spark, root), reads ``<root>/<table>.parquet`` whole, and uses
the settings meant for production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.llm.embeddings import link_embeddings
from cadence.llm.fertility import apply_quality_rules
from cadence.llm.linededup import line_groups
from cadence.llm.mixing import mix_sources
from cadence.llm.packing import pack_documents
from cadence.llm.secrets import scan_secrets
from cadence.llm.sharding import shard_documents
from cadence.llm.simhash import simhash_groups
from cadence.llm.tokencounts import count_tokens
from cadence.llm.toxicity import score_documents
from cadence.llm.vocabulary import vocabulary_path
from cadence.llm.warc import archived_pages, write_archives
from cadence.session import let_workers_import, scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SHARDS = 16


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    let_workers_import(spark)
    return spark.read.parquet(f"{root}/{table}.parquet")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read(spark, root, "documents"), vocabulary_path(WORD_VOCABULARY), capacity=2048)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth."""
    return score_documents(read(spark, root, "documents"), read(spark, root, "labels"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(read(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts, tokeniser fertility and the verdict for every document."""
    return apply_quality_rules(read(spark, root, "documents"), vocabulary_path(PIECE_VOCABULARY))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every document, the line that stands for it, and whether it stays."""
    return line_groups(read(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document the mix takes, with sources weighing 5, 2 and 1 in turn."""
    mixed = mix_sources(read(spark, root, "documents"), weights=(5, 2, 1), share=1.5, max_repeats=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def token_counts(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """Tokens of every document. Name a lasting ``cache`` to encode only texts that are new to it."""
    cache = cache or scratch_path(spark, "token-counts")
    return count_tokens(read(spark, root, "documents"), vocabulary_path(PIECE_VOCABULARY), cache, limit=4096)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 equal shards, and its shard if there were 17."""
    return shard_documents(read(spark, root, "documents"), weights=[1.0] * SHARDS)


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.95."""
    return link_embeddings(read(spark, root, "embeddings"), threshold=0.95)


def near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of 3 words, at most 3 bits apart."""
    return simhash_groups(read(spark, root, "documents"), shingle_words=3, max_bits=3)


def page_archives(spark: SparkSession, root: str, archives: str | None = None) -> DataFrame:
    """All pages written to web archives in the new folder ``archives`` and read back, one row per record."""
    archives = archives or scratch_path(spark, "web-archives")
    write_archives(read(spark, root, "pages"), archives)
    return archived_pages(spark, archives)
