"""Corpus operators at their edges: every letter, no labels, many matches, chance meetings, long lines, and the whole pipeline.

All texts are made up for the tests.
"""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cadence.llm import grouping, linededup, secrets, simhash, toxicity, vocabulary

WORDS = "river stone cloud amber lantern meadow copper violet harbor winter signal garden".split()


def words(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def test_stops_and_commas_after_every_letter():
    bpe = vocabulary.WordBpe(vocabulary.vocabulary_path("word_bpe_49k.json"))
    letters = [chr(c) for c in range(0x110000) if chr(c).isalpha()]
    texts = [text for x in letters for text in (f"a{x}.", f"{x},")]
    ids, starts = bpe.encode(pa.array(texts))
    whole = bpe.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    wrong = [t for t, a, b, w in zip(texts, starts, starts[1:], whole, strict=False) if ids[a:b].tolist() != w.ids]
    assert not wrong


def test_words_with_marks_digits_and_special_tokens():
    bpe = vocabulary.WordBpe(vocabulary.vocabulary_path("word_bpe_49k.json"))
    parts = [*"aBsStT019.,!'|<>_- \n\x00\x1f", "<|endoftext|>", "<|ENDOFTEXT|>", "'re", "\u0130", "\u030c", "\u0338", "J", "É", "\u00a0", "漢", "\ufb2a", "क़"]
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(parts, n)) for n in rng.integers(0, 20, 20_000)]
    ids, starts = bpe.encode(pa.array(texts))
    whole = bpe.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    wrong = [t for t, a, b, w in zip(texts, starts, starts[1:], whole, strict=False) if ids[a:b].tolist() != w.ids]
    assert not wrong


def test_a_word_is_encoded_once_whatever_stands_beside_it():
    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.words = tokenizer, []

        def encode_batch_fast(self, texts, **options):
            self.words += [word for text in texts for word in text.split()]
            return self.tokenizer.encode_batch_fast(texts, **options)

    bpe = vocabulary.WordBpe(vocabulary.vocabulary_path("word_bpe_49k.json"))
    bpe.tokenizer = Counting(bpe.tokenizer)
    marks = ["", ".", ",", "!!", "###", ")", "...", ":", "12", "-7"]
    for shape in ("{}{}", "({}{}"):
        bpe.encode(pa.array([shape.format(word, mark) for word in WORDS for mark in marks]))
    assert sorted(bpe.tokenizer.words) == sorted([*WORDS, *marks[1:8], "1", "2", "7", "-", "("])


def test_scores_without_labels_or_with_one(spark):
    rows = spark.createDataFrame([(i, words(i, 9)) for i in range(1, 30)], "doc_id long, text string")
    labels = "doc_id long, toxic int"
    none = spark.createDataFrame([], labels)
    assert toxicity.score_documents(rows.limit(0), none).count() == 0
    assert {r.predicted for r in toxicity.score_documents(rows, none).collect()} == {0}
    toxic = spark.createDataFrame([(i, 1) for i in range(1, 30)], labels)
    assert {r.predicted for r in toxicity.score_documents(rows, toxic).collect()} == {1}


def test_many_secrets_in_one_text(spark):
    text = " ".join(f"é token=made_up_{i:05d}" for i in range(1, 1503))
    got = secrets.scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert got.n_assign == 1502
    assert got.spans == ",".join(f"assign:{m.start()}:{m.end()}" for m in re.finditer(r"token=\w+", text))


def test_near_fingerprints_among_many_strangers(spark):
    rng = np.random.default_rng(8)
    prints = rng.integers(0, 1 << 64, 4000, "u8")
    flips = np.array([np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, k, replace=False).astype("u8")) for k in rng.integers(1, 6, 1500)])
    every = np.unique(np.concatenate([prints, prints[:1500] ^ flips])).view("i8")
    near = np.argwhere(np.triu(np.bitwise_count((every[:, None] ^ every).view("u8")) <= 3, 1))
    assert len(near) > 700
    want = {(int(every[i]), int(every[j])) for i, j in near}
    links = simhash.near_fingerprints(spark.createDataFrame([(int(x),) for x in every], "fingerprint long"))
    got = {r.node: r.component for r in grouping.connected_components(links).collect()}
    linked = {x for pair in want for x in pair}
    assert all(got.get(a, a) == got.get(b, b) for a, b in want) and set(got) | set(got.values()) == linked


def test_similar_lines_share_a_band():
    rng, pairs = np.random.default_rng(3), []
    while len(pairs) < 3000:
        line = "".join(rng.choice(list("abcdefghij "), 300))
        at = rng.choice(290, rng.integers(2, 5), replace=False)
        other = "".join("#" if i in at else c for i, c in enumerate(line))
        a, b = ({x[i : i + 8] for i in range(len(x) - 7)} for x in (line, other))
        if 0.8 <= len(a & b) / len(a | b) < 0.87:
            pairs.append((line, other))
    bands = linededup.band_hashes(*linededup.shingle_hashes([line for pair in pairs for line in pair]))
    assert (bands[::2] == bands[1::2]).any(axis=1).mean() >= 0.99


def test_long_lines_are_compared_in_bounded_memory(spark):
    """A band of 1,000 lines with 10,000 characters each: no part has more than 2.5 million characters, nor needs 400 MB."""
    rows = spark.range(1000).select(F.lit(1).alias("bucket"), F.col("id").alias("line_id"), F.lit(10_000).alias("chars"))
    size = f"1 + chars div {linededup.LINE_CHARS}"
    parts = grouping.split_groups(rows, ["bucket"], "line_id", linededup.BLOCK_LINES, size=size).groupBy("part_i", "part_j").count()
    most = parts.agg(F.max("count")).first()[0]
    assert most * 10_000 <= 2_500_000
    rng = np.random.default_rng(1)
    lines = ["".join(map(chr, rng.integers(97, 123, 10_000))) for _ in range(most)]
    lines[3] = lines[7][:-9] + "different"
    tracemalloc.start()
    i, j = linededup.similar_lines(*linededup.shingle_hashes(lines), 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (i.tolist(), j.tolist()) == ([3], [7]) and peak < 400_000_000


def test_groups_are_not_sent_whole_to_every_machine(spark):
    """A small table makes many rows here; Spark expects few, and would gather them all in the driver."""
    rows = spark.range(1000).select(F.col("id").alias("line_id"), F.explode(F.sequence(F.lit(0), F.lit(99))).alias("bucket"))
    parts = grouping.split_groups(rows, ["bucket"], "line_id", 4_000)
    assert parts.count() == 100_000
    assert "BroadcastExchange" not in parts._jdf.queryExecution().executedPlan().toString()


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("n", [0, 240])
def test_pipeline(spark, tmp_path, n):
    """A third of the documents insult the reader, some are copies, and a few rows are odd."""
    rows = [(i, words(i, 60) + (" you snivelling wretch " if i % 3 == 0 else " ") + words(i + 999, 40), "en", "ab"[i % 2], 0) for i in range(n)]
    rows += [(n + 1, rows[1][1], "en", "a", 0), (n + 2, None, None, None, None), (n + 3, "", "en", None, 0)] if n else []
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(n)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert list(packed.columns)[:7] == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    if n:
        kept = set(packed["doc_id"])
        assert kept and not any(i % 3 == 0 for i in kept if i < n)
        # The copy has lost its only line to the first document, and stands for all texts without words.
        assert not {n + 2, n + 3} & kept and packed.loc[packed["doc_id"] == n + 1, "length"].isin([1]).all()
        assert packed.groupby("sequence_id")["length"].sum().max() <= 2048
    else:
        assert packed.empty
