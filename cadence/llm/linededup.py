"""Fuzzy line deduplication by MinHash.

Lines are compared as sets of character shingles. Every line gets a signature
of minimum hashes, cut into bands; lines that share a band are candidates, and
only those with an exact Jaccard similarity of at least the threshold are
linked. Links join lines into components, and of each component the first line
of the corpus stays.

With 10 bands of 4 values, two lines with similarity 0.8 share a band with a
probability of 99.5%, and more similar lines nearly always.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.grouping import connected_components, dealt_by_part, spanning_links, split_groups, whole_groups
from cadence.llm.support import computed_once, stored, text_or_empty
from cadence.llm.vocabulary import forget_words, text_slices

SHINGLE_CHARS = 8
THRESHOLD = 0.8
BANDS, BAND_ROWS = 10, 4
#: Lines of one band that are compared in one task before the band is split. A longer line counts as several.
BLOCK_LINES = 500
LINE_CHARS = 2_000
#: Distinct shingles that are compared at once.
SHINGLE_COLUMNS = 8_192
RUN_CHARS = 30_000

_DRAWS = np.random.default_rng(7)
_FACTORS = _DRAWS.integers(0, 1 << 31, BANDS * BAND_ROWS, "uint32") * np.uint32(2) + np.uint32(1)
_OFFSETS = _DRAWS.integers(0, 1 << 32, BANDS * BAND_ROWS, "uint32")


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the character shingles of all lines, and where each line's begin.

    A line shorter than a shingle is padded to one. Lines must not be empty.
    """
    lines = [line if len(line) >= SHINGLE_CHARS else line.ljust(SHINGLE_CHARS, "\0") for line in lines]
    lengths = np.fromiter(map(len, lines), "int64", len(lines))
    rolled = np.frombuffer("".join(lines).encode("utf-32-le", "replace"), "<u4").astype("uint64")
    factor, width = 0x9E3779B97F4A7C15, 1
    while width < SHINGLE_CHARS:  # from one character to 2, 4 and 8
        rolled = rolled[:-width] * np.uint64(factor) + rolled[width:]
        factor, width = factor * factor % (1 << 64), 2 * width
    counts = lengths - SHINGLE_CHARS + 1
    starts = np.cumsum(counts) - counts
    crossing = np.cumsum(lengths)[:-1, None] - np.arange(1, SHINGLE_CHARS)
    inside = np.ones(len(rolled), bool)
    inside[crossing.ravel()] = False
    rolled = rolled[inside]
    rolled ^= rolled >> np.uint64(32)
    return rolled * np.uint64(0xD6E8FEB86659FD93), starts


def band_hashes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit value for each line and band of its MinHash signature."""
    short = (hashes >> np.uint64(32)).astype("uint32")
    bands = np.empty((len(starts), BANDS), "uint64")
    for band in range(BANDS):
        value = np.full(len(starts), band + 1, "uint64")
        for row in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
            least = np.minimum.reduceat(short * _FACTORS[row] + _OFFSETS[row], starts)
            value = (value ^ least) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        bands[:, band] = value
    return bands.view("int64")


def _line_runs(lines: list[str]) -> Iterator[tuple[int, int]]:
    """Runs of lines with about RUN_CHARS characters, whose hashes stay in the processor's cache."""
    start = chars = 0
    for i, line in enumerate(lines):
        chars += len(line)
        if chars >= RUN_CHARS:
            yield start, i + 1
            start, chars = i + 1, 0
    if start < len(lines):
        yield start, len(lines)


def _sign_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget_words()
    for batch in batches:
        for a, b in text_slices(batch.column("text")):
            texts = [t.split("\n") for t in batch.column("text").slice(a, b - a).to_pylist()]
            numbers = [[i for i, line in enumerate(lines) if line.strip()] for lines in texts]
            lines = [text[i] for text, some in zip(texts, numbers, strict=True) for i in some]
            if not lines:
                continue
            rows = pa.array(np.repeat(np.arange(a, b), [len(some) for some in numbers]))
            ids = np.array([xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace")) for line in lines], "u8").view("i8")
            bands = np.concatenate([band_hashes(*shingle_hashes(lines[i:j])) for i, j in _line_runs(lines)])
            new = np.zeros(len(ids), bool)
            new[np.unique(ids, return_index=True)[1]] = True
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(rows), batch.column("doc_key").take(rows),
                    pa.array([i for some in numbers for i in some], pa.int32()), pa.array(ids),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(new * BANDS)]).astype("int32"), bands[new].ravel()),
                ],
                names=["doc_id", "doc_key", "line_no", "line_id", "bands"],
            )


def similar_lines(hashes: np.ndarray, starts: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of lines whose sets of shingles have a Jaccard similarity of at least ``threshold``."""
    n = len(starts)
    line = np.repeat(np.arange(n), np.diff(np.append(starts, len(hashes))))
    _, shingle = np.unique(hashes, return_inverse=True)
    cells = np.unique(shingle * n + line)
    shingle, line = cells // n, cells % n
    sizes = np.bincount(line, minlength=n)
    common = np.zeros((n, n), "float32")
    for first in range(0, int(shingle[-1]) + 1, SHINGLE_COLUMNS):
        some = slice(*np.searchsorted(shingle, [first, first + SHINGLE_COLUMNS]))
        has = np.zeros((n, min(SHINGLE_COLUMNS, int(shingle[-1]) + 1 - first)), "float32")
        has[line[some], shingle[some] - first] = 1
        common += has @ has.T
    i, j = np.nonzero(np.triu(common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3, 1))
    return i, j


def _link_lines(threshold: float):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_words()
        for frame, group in whole_groups(batches, ["bucket"]):
            found_a, found_b = [], []
            cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
            ids, lines = frame["line_id"].to_numpy(), frame["line"].to_numpy()
            for a, b in zip(cuts, cuts[1:], strict=False):
                i, j = similar_lines(*shingle_hashes(lines[a:b].tolist()), threshold)
                found_a.append(ids[a + i])
                found_b.append(ids[a + j])
            yield spanning_links(np.concatenate(found_a), np.concatenate(found_b))

    return link


def line_groups(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The component of every line, and whether the line stays.

    Returns doc_id, doc_key (a hash of the id and the text), line_no (from 0),
    first_doc_id and first_line_no (the line that stands for the component) and
    kept. Texts are split at newlines; lines without a visible character are no
    lines. First is the least doc_id (null last), then the least line number.
    Rows that repeat an id and a text are one document. Equal lines are told by
    a 64-bit hash. An empty table gives an empty result.
    """
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("doc_key"), text_or_empty().alias("text")
    )
    signed = stored(
        rows.mapInArrow(_sign_lines, "doc_id long, doc_key long, line_no int, line_id long, bands array<long>"), "lines"
    )
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "line_no", "doc_key")

    # Bands that at least two distinct lines share; of bands with the same lines, one.
    # A line that a batch has several times carries its bands once.
    members = signed.select("line_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("line_id").alias("least"), F.max("line_id").alias("most")).where("least < most")
    members = stored(members.join(shared.select("bucket"), "bucket").distinct(), "line-bands")
    same_lines = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("lines"), F.bit_xor("line_id").alias("mix"), F.bit_xor(F.xxhash64("line_id")).alias("hash_mix")
    )
    chosen = same_lines.groupBy("lines", "mix", "hash_mix").agg(F.min("bucket").alias("bucket")).select("bucket")
    candidates = stored(members.join(chosen, "bucket"), "line-candidates")

    # One place of each candidate line, to read its text from.
    wanted = candidates.select("line_id").distinct()
    places = signed.where(F.size("bands") > 0).drop("bands").join(wanted, "line_id").groupBy("line_id").agg(F.min(place).alias("at"))
    by_document = places.groupBy(F.col("at.doc_key").alias("of_key")).agg(
        F.collect_list(F.struct("line_id", F.col("at.line_no").alias("line_no"))).alias("wanted")
    )
    lines = (
        rows.join(by_document, F.col("doc_key") == F.col("of_key"))
        .select("wanted", computed_once(F.split("text", "\n", -1)).alias("lines"))
        .select(F.explode(F.transform("wanted", lambda w: F.struct(
            w["line_id"].alias("line_id"), F.get("lines", w["line_no"]).alias("line")))).alias("w"))
        .select("w.line_id", "w.line")
        .dropDuplicates(["line_id"])
    )
    parts = split_groups(candidates.join(lines, "line_id"), ["bucket"], "line_id", BLOCK_LINES, size=f"1 + length(line) div {LINE_CHARS}")
    links = dealt_by_part(parts, ["bucket"]).mapInPandas(_link_lines(threshold), "a long, b long")
    groups = connected_components(links)

    grouped = signed.drop("bands").join(groups, F.col("line_id") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "line_id")
    )
    first = grouped.groupBy("component").agg(F.min(place).alias("first"))
    return grouped.join(first, "component").select(
        "doc_id", "doc_key", "line_no",
        F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"),
        (F.col("doc_key").eqNullSafe(F.col("first.doc_key")) & (F.col("line_no") == F.col("first.line_no"))).alias("kept"),
    )


def drop_repeated_lines(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents without the lines that ``line_groups`` does not keep.

    Columns and rows stay as they are, but for ``text`` and, if there is one,
    ``n_chars``, which follows the text. A document whose lines all stand
    elsewhere keeps an empty text.
    """
    gone = (
        line_groups(documents, threshold).where(~F.col("kept")).groupBy(F.col("doc_key").alias("__of_key"))
        .agg(F.concat(F.array(F.lit(-1)), F.sort_array(F.collect_set("line_no"))).alias("__gone"))
    )
    # What stays are the runs of lines between those that go.
    lines = F.when(F.col("__gone").isNotNull(), F.split("text", "\n", -1))
    runs = F.transform("__gone", lambda at, i: F.slice(
        "__lines", at + 2, F.coalesce(F.get("__gone", i + 1), F.size("__lines")) - at - 1))
    text = F.when(F.col("__gone").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(runs), "\n"))
    cut = (
        documents.join(gone, F.xxhash64("doc_id", "text") == F.col("__of_key"), "left")
        .withColumn("__lines", computed_once(lines)).withColumn("text", text)
    )
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("__gone").isNull(), F.col("n_chars")).otherwise(length))
    return cut.select(*documents.columns)
