"""Token counts through a cache keyed by digests of content and tokenizer.

A text that was ever counted with the same tokenizer file is never encoded
again, whichever document it comes from. Only the distinct texts that the cache
lacks are encoded, and their counts are appended to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.support import text_or_empty
from cadence.llm.vocabulary import load_vocabulary, text_slices

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


def tokenizer_digest(path: str) -> str:
    """The version of a tokenizer: a digest of its file."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts; none if nothing was stored yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def _encode_texts(tokenizer: str, version: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(tokenizer)
        for batch in batches:
            texts = batch.column("text")
            counts = [np.diff(vocabulary.encode(texts.slice(a, b - a))[1]) for a, b in text_slices(texts)]
            n = np.concatenate(counts) if counts else np.zeros(0, "int64")
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array([version] * len(n), pa.string()), pa.array(n, pa.int64())],
                names=["digest", "tokenizer", "n_tokens"],
            )

    return encode


def count_tokens(documents: DataFrame, tokenizer: str, cache: str, limit: int = 4096) -> DataFrame:
    """Tokens of every document, from the cache at ``cache`` where it has them.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit, one row per input
    row. Content is normalised only by reading a null text as empty, since any
    further change could alter a count. ``tokenizer`` is the path of a
    vocabulary file and must exist on every machine. Should a run stop half-way
    or two runs append the same text, the cache holds equal rows for it; reads
    take one. An empty table gives an empty result.
    """
    spark, version = documents.sparkSession, tokenizer_digest(tokenizer)
    text = text_or_empty()
    digest = F.unhex(F.sha2(text, 256))
    contents = documents.select(digest.alias("digest"), text.alias("text"))
    stored = read_cache(spark, cache).where(F.col("tokenizer") == version).select("digest")
    misses = contents.join(stored, "digest", "left_anti").dropDuplicates(["digest"])
    misses.mapInArrow(_encode_texts(tokenizer, version), CACHE_SCHEMA).write.mode("append").parquet(cache)

    counts = (
        read_cache(spark, cache).where(F.col("tokenizer") == version).groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))
    )
    return (
        documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest"))
        .join(counts, "digest")
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
