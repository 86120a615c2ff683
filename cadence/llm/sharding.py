"""Weighted rendezvous hashing of records into shards.

Each record draws one pseudo-random score per shard from its own key, and goes
to the shard with the highest score. Adding a shard adds one score and leaves
the others as they were, so the only records that move are those that the new
shard wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows that share one numbering task, on average.
SLOT_BLOCK_ROWS = 50_000


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """The shard of a key: the highest of ``-weight / ln(u)`` over all shards.

    ``u`` is uniform in (0, 1) and depends only on the key, the seed and the
    shard's number. A shard receives keys in proportion to its weight; a weight
    of zero empties it. A null key is a key like any other.
    """
    if not weights or any(w < 0 for w in weights) or not any(weights):
        raise ValueError("weights must be non-negative, with at least one above zero")

    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed), F.lit(shard)), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(-shard).alias("minus_shard"))

    scores = [score(i, w) for i, w in enumerate(weights) if w > 0]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return (-best["minus_shard"]).cast("int")


def with_slots(rows: DataFrame, shard: str, order: Sequence[str]) -> DataFrame:
    """Number the rows of every shard from 0 without gaps, as column ``slot``.

    A shard is cut into blocks by a hash of the ordering columns. Blocks are
    numbered in parallel, and a running total over the block sizes gives each
    block its first number, so no task holds a whole shard. Rows that are equal
    in every ordering column are interchangeable.
    """
    total = rows.count()
    blocks = max(1, -(-total // SLOT_BLOCK_ROWS))
    blocked = rows.withColumn("__block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    before = Window.partitionBy(shard).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocked.groupBy(shard, "__block")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select(shard, "__block", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    )
    within = Window.partitionBy(shard, "__block").orderBy(*order)
    numbered = blocked.withColumn("__place", F.row_number().over(within) - 1)
    return (
        numbered.join(starts, [shard, "__block"])
        .withColumn("slot", F.col("__start") + F.col("__place"))
        .drop("__block", "__start", "__place")
    )


def shard_documents(documents: DataFrame, weights: Sequence[float], seed: int = 0) -> DataFrame:
    """Assign every document to a shard, and say where it goes if one is added.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, law
    (``key``: the key and the shard count decide), shard, slot (its place in
    the shard) and grown_shard (its shard once one more, of mean weight, is
    added). A null text has no bytes. Other columns of the input are ignored.
    Repeated rows land in one shard under different slots. An empty table gives
    an empty result.
    """
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    grown = [*weights, sum(weights) / len(weights)]
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights, seed).alias("shard"),
        rendezvous_shard(F.col("doc_id"), grown, seed).alias("grown_shard"),
    )
    numbered = with_slots(rows, "shard", ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
