"""Spelling variants against brute force. All words are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest

from cadence.llm import spelling


def one_edit(a, b):
    """Whether b is a with one letter inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(texts):
    n = Counter()
    for text in texts:
        n.update(w for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")) if len(w) >= 7)
    n = {w: c for w, c in n.items() if c >= 2}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: x for w, x in best.items() if n[x] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


@pytest.mark.parametrize("block_words", [4_000, 7])
def test_variants_equal_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abé"), rng.integers(7, 10))) for _ in range(700)]
    words += ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "Ärgerlich", "ärgerlich", "x" * 5000, "x" * 5001, "x" * 12_000]
    texts = [" ".join(rng.choice(words, 60)) for _ in range(150)]
    texts += ["recxive, Receive; receives " + "receive " * 40, "recxives receives", "receives " * 900, "x" * 5000 + "," + "x" * 5001, None, "", "a1b 77"] * 2
    rows = spark.createDataFrame([(i % 50 or None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = spelling.spelling_variants(rows).collect()
    want = variants(texts)
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert any(len({word, form, root}) == 3 for word, form, root, *_ in want)


def test_no_documents(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
