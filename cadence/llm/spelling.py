"""Spelling variants: words that are one edit apart, grouped under the most common form.

Words are compared as padded matrices of code points, block against block. Two
words are a single edit apart exactly if their common prefix and their common
suffix together reach the longer length minus one.

One of the two then covers half of the word. So words meet only in cells of
equal length, or of lengths one apart, with the same first or the same last
half, and no other pair has to be compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.grouping import dealt_by_part, split_groups, whole_groups
from cadence.llm.support import stored, text_or_empty

MIN_LENGTH = 7
MIN_COUNT = 2
#: A form is this many times as common as its variant.
RATIO = 10
#: Words of one cell that are compared in one task before the cell is split, and words in one tile.
BLOCK_WORDS = 4_000
TILE_WORDS = 256
#: Distinct words that a worker counts before it hands them on.
COUNTED_WORDS = 500_000

_WORDS = re.compile(f"[A-Za-zÀ-ÿ]{{{MIN_LENGTH},}}")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column("text"):
            lowered = text.as_buffer().to_pybytes().lower().decode("utf-8", "replace")  # A to Z only
            counts.update(_WORDS.findall(lowered))
            if len(counts) > COUNTED_WORDS:
                yield counted()
                counts.clear()
    yield counted()


def count_words(documents: DataFrame) -> DataFrame:
    """Words of at least ``MIN_LENGTH`` letters that occur ``MIN_COUNT`` times or more in all texts: word, n."""
    counts = documents.select(text_or_empty().alias("text")).mapInArrow(_count_words, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def code_points(words: list[str], width: int, right: bool = False) -> np.ndarray:
    """One row of code points for each word, padded with zeros after or before it."""
    padded = "".join([w.rjust(width, "\0") if right else w.ljust(width, "\0") for w in words])
    return np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(len(words), width)


def common_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row of ``left`` with each row of ``right``."""
    alive = np.ones((len(left), len(right)), bool)
    lengths = np.zeros((len(left), len(right)), "int16")
    for a, b in zip(left.T, right.T, strict=True):
        alive &= a[:, None] == b
        if not alive.any():
            break
        lengths += alive
    return lengths


def _tiles(longest: np.ndarray) -> list[slice]:
    """Runs of at most ``TILE_WORDS`` rows of similar length, so that padding stays small. ``longest`` ascends."""
    tiles, start = [], 0
    while start < len(longest):
        stop = min(start + TILE_WORDS, int(np.searchsorted(longest, 2 * longest[start], side="right")))
        tiles.append(slice(start, stop))
        start = stop
    return tiles


def _near_in_tiles(rows: pd.DataFrame, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one part that are a single edit apart.

    Two words with a common first half are paired in the cell of that half only.
    """
    words, longest = rows["word"].tolist(), rows["longest"].to_numpy("int64")
    home = np.fromiter(map(len, words), "int64", len(words)) == longest
    last_half, block = rows["last_half"].to_numpy(bool), rows["block"].to_numpy()
    across = (rows["part_i"] != rows["part_j"]).to_numpy()
    tiles = _tiles(longest)
    for k, i in enumerate(tiles):
        for j in tiles[k:]:
            if group[j.start] > group[i.stop - 1]:
                break
            wanted = (group[i, None] == group[j]) & (home[i, None] | home[j]) & (last_half[i, None] == last_half[j])
            wanted &= ~(across[i, None] & (block[i, None] == block[j]))
            if i is j:
                wanted = np.triu(wanted, 1)
            width = int(max(longest[i.stop - 1], longest[j.stop - 1]))
            prefix = common_lengths(code_points(words[i], width), code_points(words[j], width))
            suffix = common_lengths(code_points(words[i], width, right=True)[:, ::-1], code_points(words[j], width, right=True)[:, ::-1])
            half = longest[i, None] // 2
            wanted &= (prefix + suffix >= longest[i, None] - 1) & np.where(last_half[i, None], prefix < half, prefix >= half)
            x, y = np.nonzero(wanted)
            yield i.start + x, j.start + y


def _link_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word of a part that has near ones there: their number and the most common of them."""
    for rows, group in whole_groups(batches, ["cell"]):
        pairs = list(_near_in_tiles(rows, group))
        x, y = (np.concatenate([pair[k] for pair in pairs]) for k in (0, 1))
        if not len(x):
            continue
        # Places in the order in which a form is chosen: most common first, then by code point.
        order = sorted(range(len(rows)), key=list(zip(-rows["n"], rows["word"], strict=True)).__getitem__)
        place = np.empty(len(rows), "int64")
        place[order] = np.arange(len(rows))
        best = np.full(len(rows), len(rows))
        np.minimum.at(best, x, place[y])
        np.minimum.at(best, y, place[x])
        near = np.bincount(x, minlength=len(rows)) + np.bincount(y, minlength=len(rows))
        linked = np.flatnonzero(near)
        chosen = rows.iloc[np.array(order)[best[linked]]]
        yield pd.DataFrame({
            "word": rows["word"].to_numpy()[linked], "near": near[linked],
            "best": chosen["word"].to_numpy(), "best_n": chosen["n"].to_numpy(),
        })


def near_words(words: DataFrame) -> DataFrame:
    """Number and best of the words that are one edit apart, for each that has any: word, n_near, best, best_n.

    ``words`` has distinct words of two letters or more, and n. The best is the
    most common, of equal ones the first by code point.
    """
    # Cells ascend with their length, so that tiles hold words of similar length.
    cell = F.shiftleft(F.col("m").cast("long"), 36) + F.pmod(F.xxhash64("last_half", "half"), F.lit(1 << 36))
    cells = (
        words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("m"))
        .select("word", "n", "m", F.explode(F.array(F.lit(False), F.lit(True))).alias("last_half"))
        .withColumn("half", F.when(F.col("last_half"), F.expr("right(word, m div 2)")).otherwise(F.expr("left(word, m div 2)")))
        .select("word", "n", F.col("m").alias("longest"), "last_half", cell.alias("cell"))
    )
    parts = dealt_by_part(split_groups(cells, ["cell"], "word", BLOCK_WORDS, home="length(word) = longest"), ["cell"])
    linked = parts.mapInPandas(_link_words, "word string, near long, best string, best_n long")
    first = F.min(F.struct((-F.col("best_n")).alias("minus_n"), "best"))
    return linked.groupBy("word").agg(F.sum("near").alias("n_near"), first.alias("first")).select(
        "word", "n_near", F.col("first.best").alias("best"), (-F.col("first.minus_n")).alias("best_n")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms: word, root.

    Each round doubles the steps taken. A form is ``RATIO`` times as common as
    its variant, so a chain is no longer than the logarithm of the counts.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        onward = steps.select(F.col("word").alias("from_word"), F.col("root").alias("onward"))
        joined = stored(steps.join(onward, F.col("root") == F.col("from_word"), "left"), "word-forms")
        steps = joined.select("word", F.coalesce("onward", "root").alias("root"))
        if joined.where(F.col("onward").isNotNull()).isEmpty():
            return steps


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Words of all texts with the form they are a variant of.

    Words are runs of Latin letters, A to Z lower-cased. Returns word, form (the most common word one edit
    away, if it is at least ``RATIO`` times as common; else null), root (the
    last of the chain of forms, the word itself without one), n (occurrences),
    n_near (words one edit away) and form_n. Null and empty texts have no
    words, repeated rows count each, and other columns are ignored. An empty table gives an empty result.
    """
    words = stored(count_words(documents), "words")
    near = stored(near_words(words), "words-near")
    found = words.join(near, "word", "left").withColumn("is_form", F.col("best_n") >= F.col("n") * RATIO)
    forms = found.where("is_form").select("word", F.col("best").alias("form"))
    roots = last_forms(forms).withColumnRenamed("word", "of_word")
    return found.join(roots, F.col("word") == F.col("of_word"), "left").select(
        "word", F.when(F.col("is_form"), F.col("best")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("is_form"), F.col("best_n")).alias("form_n"),
    )
