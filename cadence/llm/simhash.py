"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, whether most of the text's shingle
hashes have it set. Similar texts differ in few bits.

Fingerprints are embedded as bit counts of segments, in each half four of two
bits and 24 of one. The Manhattan distance of two embeddings is never above the
number of bits in which the fingerprints differ. If at most three bits differ,
one half of the segments differs by at most one count. So the cells of a grid
are the embeddings of a half: each fingerprint is at home in two cells and
visits those one count up. Rows that meet in a cell where one is at home are
within the bound and are then compared exactly. Wider segments would make fewer
cells but bring more strangers together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.grouping import connected_components, dealt_by_part, spanning_links, split_groups, whole_groups
from cadence.llm.support import stored, text_or_empty

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Rows of one cell that are compared in one task before the cell is split.
BLOCK_ROWS = 4_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a whole text, as an unsigned number; 0 without words.

    A to Z are lower-cased, words are split at ASCII white space, and a text
    with fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    stops = ends[shingle_words - 1 :].tolist() or [len(joined)]
    starts = [0, *(ends[: len(stops) - 1] + 1).tolist()]
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops, strict=True)], "<u8")
    set_bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int.from_bytes(np.packbits(set_bits * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint_documents(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a long with the same 64 bits) of every document; a null text is empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], names=["doc_id", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def _cells(bits: Column, half: int) -> Column:
    """Cells of one half of a fingerprint: its home, and those one count up.

    A cell is the bit counts of the half's segments: the lowest eight bits hold
    four counts of two bits each, the other bits are counts of themselves.
    """
    own = F.shiftrightunsigned(bits, 32 * half).bitwiseAND(F.lit(0xFFFFFFFF))
    own = own - F.shiftrightunsigned(own, 1).bitwiseAND(F.lit(0x55))
    pairs, singles = (F.array(*[F.lit(1 << i).cast("long") for i in places]) for places in (range(0, 8, 2), range(8, 32)))
    room = F.concat(
        F.filter(pairs, lambda one: own.bitwiseAND(one * 3) < one * 2), F.filter(singles, lambda one: own.bitwiseAND(one) == 0)
    )

    def cell(place: Column, home: bool) -> Column:
        return F.struct(F.lit(half).alias("half"), place.alias("cell"), F.lit(home).alias("home"))

    return F.concat(F.array(cell(own, True)), F.transform(room, lambda one: cell(own + one, False)))


def _link_cells(max_bits: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, group in whole_groups(batches, ["half", "cell"]):
            bits, home = rows["fingerprint"].to_numpy("int64"), rows["home"].to_numpy(bool)
            found_a, found_b = [], []
            # All rows of equal cells, one distance in the order at a time.
            here, apart = np.arange(len(rows) - 1), 1
            while len(here):
                here = here[here + apart < len(rows)]
                here = here[group[here] == group[here + apart]]
                there = here + apart
                near = (home[here] | home[there]) & (np.bitwise_count((bits[here] ^ bits[there]).view("u8")) <= max_bits)
                found_a.append(bits[here[near]])
                found_b.append(bits[there[near]])
                apart += 1
            if found_a:
                yield spanning_links(np.concatenate(found_a), np.concatenate(found_b))

    return link


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``max_bits`` bits: enough to connect all of them."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid finds fingerprints that differ in at most 3 bits")
    cells = prints.select("fingerprint", F.explode(F.concat(*[_cells(F.col("fingerprint"), half) for half in (0, 1)])).alias("at"))
    cells = cells.select("fingerprint", "at.half", "at.cell", "at.home")
    parts = dealt_by_part(split_groups(cells, ["half", "cell"], "fingerprint", BLOCK_ROWS, home="home"), ["half", "cell"])
    return parts.mapInPandas(_link_cells(max_bits), "a long, b long")


def simhash_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate group of every document: doc_id, fingerprint and component_id.

    The fingerprint is 16 hexadecimal digits, component_id the least doc_id that
    links reach. One row per input row. Texts without words have fingerprint
    zero and are linked like any other. Null ids are never the least unless a
    group has no other. An empty table gives an empty result.

    All joins are merges: their tables have a row for each fingerprint, and grow
    too large to be sent whole to every machine by way of the driver.
    """
    prints = stored(fingerprint_documents(documents, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "fingerprints-distinct")
    groups = connected_components(near_fingerprints(distinct, max_bits))
    named = distinct.join(groups.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")
    )
    least = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    of_print = named.join(least.hint("merge"), "component").select("fingerprint", "component_id")
    return prints.join(of_print.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group, with its columns unchanged: the least doc_id, null last; of equal ids, any one row."""
    numbered = stored(documents.withColumn("__row", F.monotonically_increasing_id()), "near-copies")
    groups = simhash_groups(numbered.select(F.col("__row").alias("doc_id"), "text"), shingle_words, max_bits)
    members = groups.select(F.col("doc_id").alias("__row"), "component_id").join(numbered.select("__row", "doc_id").hint("merge"), "__row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").cast("long").alias("doc_id"), "__row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(F.col("first.__row").alias("__row"))
    return numbered.join(kept.hint("merge"), "__row", "left_semi").select(*documents.columns)
