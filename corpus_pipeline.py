"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and returns a DataFrame. Its result is
written as Parquet and read again as the next stage's documents, so a failed
run can go on from the last stage that was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.llm.linededup import drop_repeated_lines
from cadence.llm.mixing import take_mix
from cadence.llm.packing import pack_documents
from cadence.llm.queries import WORD_VOCABULARY, read
from cadence.llm.simhash import keep_one_of_each_group
from cadence.llm.toxicity import drop_toxic, fit_on_documents
from cadence.llm.vocabulary import vocabulary_path
from cadence.session import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that a classifier learned from the labelled documents finds toxic."""
    return drop_toxic(docs, fit_on_documents(read(spark, root, "documents"), read(spark, root, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one line of each group of similar lines."""
    return drop_repeated_lines(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each_group(docs, shingle_words=3, max_bits=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents until each source has its share of words."""
    return take_mix(docs, weights=(5, 2, 1), share=1.5, max_repeats=2.0)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary_path(WORD_VOCABULARY), capacity=2048)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table in ``root`` and return the packed sequences."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
