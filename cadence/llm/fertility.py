"""Quality rules from how a public vocabulary takes a text apart.

Text that a vocabulary was made for splits into few, varied tokens. Encoded
data, broken encodings and repeated filler split into many short tokens, bytes
or few different tokens. Three measures show it: characters per token, the
share of byte tokens, and the entropy of the tokens. What is usual depends on
the language, so every language has a band of its own, taken from all its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.support import stored, text_or_empty
from cadence.llm.vocabulary import CodedWords, load_vocabulary, text_slices

MEASURES = ("chars_per_token", "byte_share", "token_entropy")
#: A band reaches so many quartile distances, and at least so far, beyond the quartiles.
FENCE = 2.5
LEAST_REACH = {"chars_per_token": 0.13, "byte_share": 0.03, "token_entropy": 0.9}
#: The plain rules: fewer words, or a greater share of repeated words, reject a text.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURED_SCHEMA = (
    "doc_id long, lang string, " + ", ".join(f"{c} long" for c in COUNTS) + ", " + ", ".join(f"{m} double" for m in MEASURES)
)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line of the text."""
    if "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a window of three words which the text has at least twice."""
    if len(codes) < 4:
        return 0
    wide = codes.astype("int64")
    bits = 21
    pairs = (wide[:-1] << bits) | wide[1:]
    if wide.max() >> bits:  # three such codes don't fit into one number, a numbered pair and a code do
        bits = 32
        pairs = np.unique((wide[:-1] << bits) | wide[1:], return_inverse=True)[1]
    windows = (pairs[:-1] << bits) | wide[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    found = np.zeros(len(windows), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    covered = np.zeros(len(codes), bool)
    for shift in range(3):
        covered[shift : shift + len(found)] |= found
    return int(covered.sum())


def token_entropy(ids: np.ndarray) -> float:
    """Shannon entropy, in bits, of the tokens of a text."""
    if not len(ids):
        return 0.0
    counts = np.bincount(ids)
    counts = counts[counts > 0]
    return float(np.log2(len(ids)) - (counts * np.log2(counts)).sum() / len(ids))


def _measure_texts(tokenizer: str):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(tokenizer)
        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                rows = batch.slice(a, b - a)
                texts = rows.column("text")
                words = CodedWords.split(texts)
                symbols = pc.count_substring_regex(words.distinct, r"[#*$%&|<>]").to_numpy(zero_copy_only=False)
                ids, starts = vocabulary.encode(texts)
                lengths = np.diff(starts)
                bytes_before = np.concatenate([[0], np.cumsum(vocabulary.is_byte[ids])])
                n_bytes = bytes_before[starts[1:]] - bytes_before[starts[:-1]]
                some = np.maximum(lengths, 1)
                columns = [
                    rows.column("doc_id"),
                    rows.column("lang"),
                    np.diff(words.starts),
                    words.per_text(pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)),
                    words.per_text(symbols),
                    [repeated_lines(t) for t in texts.to_pylist()],
                    [repeated_words(words.codes[i:j]) for i, j in zip(words.starts, words.starts[1:], strict=False)],
                    pc.utf8_length(texts).to_numpy(zero_copy_only=False) / some,
                    n_bytes / some,
                    [token_entropy(ids[i:j]) for i, j in zip(starts, starts[1:], strict=False)],
                ]
                kinds = [pa.int64(), pa.string(), *[pa.int64()] * len(COUNTS), *[pa.float64()] * len(MEASURES)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) if not isinstance(c, pa.Array) else c.cast(k) for c, k in zip(columns, kinds, strict=True)],
                    names=["doc_id", "lang", *COUNTS, *MEASURES],
                )

    return measure


def measure_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Word counts and fertility measures of every whole text; a null text is empty."""
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    return rows.mapInArrow(_measure_texts(tokenizer), MEASURED_SCHEMA)


def language_bands(measured: DataFrame) -> DataFrame:
    """The band of each measure for every language, from all rows given.

    Texts with equal measures count once, so that many copies of one text do not narrow a band.
    """
    quartiles = measured.select("lang", *MEASURES).distinct().groupBy("lang").agg(
        *[F.percentile_approx(m, [0.25, 0.75], 1000).alias(m) for m in MEASURES]
    )
    bounds = []
    for m in MEASURES:
        low, high = F.get(m, 0), F.get(m, 1)
        reach = F.greatest((high - low) * FENCE, F.lit(LEAST_REACH[m]))
        bounds.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(m))
    return quartiles.select("lang", *bounds)


def apply_quality_rules(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Judge every document by the plain rules and its language's bands.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and the three measures, one row per input
    row. Bands come from the texts that pass the plain rules, and every language
    has its own, however few its texts. A null language is a language of its
    own. An empty table gives an empty result.
    """
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = stored(measure_documents(documents, tokenizer).withColumn("base_failed", base_failed), "fertility")
    bands = stored(language_bands(measured.where(~F.col("base_failed"))), "fertility-bands")
    own = bands.select(F.col("lang").alias("of_lang"), *[F.col(m).alias(f"own_{m}") for m in MEASURES])
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & F.col(m).between(F.col(f"own_{m}.low"), F.col(f"own_{m}.high"))
    return measured.join(own, F.col("lang").eqNullSafe(F.col("of_lang")), "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & inside).alias("kept"), *MEASURES
    )
