"""Comparing rows within groups of any size, and joining links into components.

Near-duplicate search ends in groups of rows that share a key and have to be
compared. ``split_groups`` cuts large groups into blocks and sends every pair of
blocks to a task of its own; ``whole_groups`` reads the result group by group.
Tasks return a spanning forest of the links they find, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.support import stored


def split_groups(rows: DataFrame, key: Sequence[str], identity: str, block_rows: int, home: str = "true", size: str = "1") -> DataFrame:
    """Rows of groups with at least two, split so that no part exceeds about ``2 * block_rows``.

    Only groups with a row for which the SQL condition ``home`` holds are kept:
    where no row is at home, no pair is wanted. A row counts as many as the SQL
    expression ``size`` says.

    Adds ``block`` (the row's own), ``part_i`` and ``part_j`` (the pair of blocks
    that meet). Two rows of a group meet in exactly one part if their blocks
    differ; rows of one block also meet in its parts with others, where
    ``part_i < part_j``.

    Rows and sizes are merged, never sent whole to every machine: rows often
    come from an ``explode``, which makes many more of them than their size on
    disk suggests.
    """
    sizes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("__rows"), F.sum(F.expr(size)).alias("__size"), F.max(F.expr(home)).alias("__home"))
    sizes = sizes.where("__rows > 1 and __home").drop("__home")
    blocks = F.ceil(F.col("__size") / block_rows)
    own = F.pmod(F.xxhash64(identity), F.col("__blocks")).cast("int")
    others = F.sequence(F.lit(0), (F.col("__blocks") - 1).cast("int"))
    return (
        rows.join(sizes.hint("merge"), list(key))
        .withColumn("__blocks", blocks)
        .withColumn("block", own)
        .withColumn("__other", F.explode(others))
        .withColumn("part_i", F.least("block", "__other"))
        .withColumn("part_j", F.greatest("block", "__other"))
        .drop("__rows", "__size", "__blocks", "__other")
    )


def dealt_by_part(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Bring the rows of every part together and in order, for ``whole_groups``."""
    part = [*key, "part_i", "part_j"]
    return rows.repartition(*part).sortWithinPartitions(*part)


def whole_groups(batches: Iterator[pd.DataFrame], key: Sequence[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames of complete parts, each with a running number of the part that a row is in."""
    part, kept = [*key, "part_i", "part_j"], None

    def numbered(frame: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
        values = frame[part].to_numpy("int64")
        return frame, np.concatenate([[0], np.cumsum((values[1:] != values[:-1]).any(axis=1))])

    for batch in batches:
        frame = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        if not len(frame):
            continue
        _, number = numbered(frame)
        last = int(np.searchsorted(number, number[-1]))
        kept = frame.iloc[last:].reset_index(drop=True)
        if last:
            yield frame.iloc[:last].reset_index(drop=True), number[:last]
    if kept is not None:
        yield numbered(kept)


def spanning_links(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """A star for each component of the links ``a[i] - b[i]``: every node with the least node it reaches."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = places[: len(a)], places[len(a) :]
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[x], least[y])
        after = least.copy()
        np.minimum.at(after, least[x], low)
        np.minimum.at(after, least[y], low)
        after = after[after]
        if (after == least).all():
            break
        least = after
    other = least != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[other], "b": nodes[least[other]]})


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that every linked node reaches: node, component.

    ``links`` has two long columns a and b. Distributed union-find: in turn, the
    greater and the lesser neighbours of each node are hung on its least
    neighbour, until every component is a star. Rounds grow with the logarithm
    of the longest chain. Each round is stored, and a node with very many
    neighbours is only ever aggregated and joined, never gathered in memory. The
    joins are merges, so that no table of nodes passes through the driver.
    """
    stars = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct(),
        "components",
    )
    state = _summary(stars)
    while state[0]:
        both = stars.unionByName(stars.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("least"))
        greater = both.join(least.hint("merge"), "node").where("component > node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        least = greater.groupBy("node").agg(F.min("component").alias("least"))
        lesser = greater.join(least.hint("merge"), "node").where("component != least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        stars = stored(
            lesser.unionByName(least.withColumnRenamed("least", "component")).distinct(), "components"
        )
        before, state = state, _summary(stars)
        if state == before:
            break
    return stars


def _summary(links: DataFrame) -> tuple:
    row = links.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("node", "component").cast("decimal(38,0)")), F.lit(0))
    ).first()
    return tuple(row)
