"""Mixing sources to target weights by pivotal dependent rounding.

A source's target fixes how often each of its documents should appear, such as
1.3 times. The whole part is given to every document; the fraction is a
probability that has to become 0 or 1. Pivotal rounding takes two documents at
a time and moves words from one to the other, in a random direction and with
fair odds, until one of them is whole. Each move keeps the words of the pair,
so the source ends at its target but for one last document.

Blocks of a source are rounded in parallel. Each leaves at most one fractional
document, and those meet in the next level of a reduction tree.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadence.llm.support import WORD_PATTERN, stored, text_or_empty

#: Documents of one source that share a task, and residuals that meet in one.
BLOCK_DOCUMENTS = 20_000
TREE_WIDTH = 256


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """Words that each source should contribute: source, source_size, target.

    Sources in code-point order, null last, take the weights in turn. They
    divide ``share`` times all words by weight. No source gives more than
    ``max_repeats`` times its size; what that leaves over goes to the others by
    weight. The fill level that results is found by sorting the sources by the
    level at which each is exhausted. One row per source is all this handles.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    rows = per_source.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    rows = rows.select(
        "source", "source_size", "weight", "cap",
        (F.sum("source_size").over(everything) * F.lit(float(share))).alias("wanted"),
        (F.sum("cap").over(by_level) - F.col("cap")).alias("cap_before"),
        (F.sum("weight").over(everything) - F.sum("weight").over(by_level) + F.col("weight")).alias("weight_left"),
    ).withColumn("full", F.col("cap") * F.col("weight_left") <= F.col("weight") * (F.col("wanted") - F.col("cap_before")))
    given = F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * (F.col("wanted") - given) / open_weight)
    return rows.select("source", "source_size", target.alias("target"))


def pivotal_round(fractions: np.ndarray, words: np.ndarray, seed: int) -> np.ndarray:
    """Make all but at most one of the fractions 0 or 1, keeping ``sum(fractions * words)``."""
    x = fractions.astype("float64").copy()
    draws = np.random.default_rng(seed).random(len(x))
    carry = -1
    for i in range(len(x)):
        if not 0.0 < x[i] < 1.0:
            continue
        if carry < 0:
            carry = i
            continue
        a, b, wa, wb = x[carry], x[i], words[carry], words[i]
        up, down = min(wa * (1 - a), wb * b), min(wa * a, wb * (1 - b))
        if draws[i] * (up + down) < down:
            a, b, whole_a = a + up / wa, b - up / wb, wa * (1 - a) <= wb * b
            ends = (1.0, 0.0)
        else:
            a, b, whole_a = a - down / wa, b + down / wb, wa * a <= wb * (1 - b)
            ends = (0.0, 1.0)
        if whole_a:
            x[carry], x[i], carry = ends[0], b, i
        else:
            x[carry], x[i] = a, ends[1]
        if not 0.0 < x[carry] < 1.0:
            carry = -1
    return x


def _round_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    # Largest first, so that the document left over at the end tends to be a small one.
    rows = rows.sort_values(["words", "draw", "doc_id"], ascending=[False, True, True], ignore_index=True)
    seed = zlib.crc32(repr(tuple(None if pd.isna(k) else str(k) for k in key)).encode())
    x = pivotal_round(rows["fraction"].to_numpy(), rows["words"].to_numpy("float64"), seed)
    return rows.assign(fraction=x)


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, doc_key, source, size, source_size, target, copies and
    taken (copies times size), one row per input row. Size is the number of
    words; a null text has none. A document is taken between 0 and
    ``ceil(max_repeats)`` times. The draws depend on the rows alone, so reruns
    agree. Rows that repeat an id, source and text are one document and share
    one decision. A document without words costs nothing and keeps its whole
    copies. An empty table gives an empty result.
    """
    sized = stored(
        documents.select(
            "doc_id",
            "source",
            F.xxhash64("doc_id", "text").alias("doc_key"),
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    targets = source_targets(sized, weights, share, max_repeats)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    distinct = sized.groupBy("doc_id", "source", "doc_key", "size").agg(F.count(F.lit(1)).alias("rows"))
    per_source = distinct.groupBy("source").agg(F.count(F.lit(1)).alias("documents"))
    sources = stored(
        targets.join(per_source, targets["source"].eqNullSafe(per_source["source"]))
        .select(
            targets["source"].alias("of_source"), "source_size", "target", ratio.alias("ratio"),
            F.ceil(F.col("documents") / BLOCK_DOCUMENTS).alias("blocks"),
        ),
        "mix-sources",
    )
    draw = F.xxhash64("doc_id", "doc_key", F.lit(seed))
    level = (
        distinct.join(sources, F.col("source").eqNullSafe(F.col("of_source")))
        .where(F.col("size") > 0)
        .select(
            "doc_id", "source", "doc_key", "size",
            (F.col("size") * F.col("rows")).alias("words"),
            (F.col("ratio") - F.floor("ratio")).alias("fraction"),
            draw.alias("draw"),
            F.pmod(draw, F.col("blocks")).alias("block"),
        )
    )
    blocks = sources.agg(F.max("blocks")).first()[0] or 1
    fractional = (F.col("fraction") > 0) & (F.col("fraction") < 1)
    settled = []
    while True:
        level = stored(level.groupBy("source", "block").applyInPandas(_round_block, level.schema), "mix-level")
        if blocks == 1:
            settled.append(level)
            break
        settled.append(level.where(~fractional))
        level = level.where(fractional).withColumn("block", F.floor(F.col("block") / TREE_WIDTH))
        blocks = -(-blocks // TREE_WIDTH)
    decided = settled[0]
    for more in settled[1:]:
        decided = decided.unionByName(more)
    decided = decided.select(
        F.col("doc_key").alias("of_key"), F.col("source").alias("key_source"),
        F.round("fraction").cast("int").alias("extra"),
    )
    copies = F.floor("ratio").cast("int") + F.coalesce(F.col("extra"), F.lit(0))
    return (
        sized.join(sources, F.col("source").eqNullSafe(F.col("of_source")))
        .join(decided, (F.col("doc_key") == F.col("of_key")) & F.col("source").eqNullSafe(F.col("key_source")), "left")
        .select(
            "doc_id", "doc_key", "source", "size", "source_size", "target",
            copies.alias("copies"), (copies * F.col("size")).cast("long").alias("taken"),
        )
    )


def take_mix(documents: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: every document as often as ``mix_sources`` takes it."""
    decided = mix_sources(documents, **settings).select("doc_key", "source", "copies").distinct()
    decided = decided.select(*[F.col(c).alias(f"__{c}") for c in decided.columns])
    same = (F.xxhash64("doc_id", "text") == F.col("__doc_key")) & F.col("source").eqNullSafe(F.col("__source"))
    repeated = F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int")))
    return documents.join(decided, same).withColumn("__copy", repeated).select(*documents.columns)
