"""Merkle manifests against trees built in memory. All records are made up for the tests."""

from hashlib import sha256

import pytest

from cadence.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, tree string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    key, source, lang, n_chars, text = row
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, source, lang, n_chars, text)))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i : i + 8])) for i in range(0, len(found[-1]), 8)])
    return found


def beside(tree, rank):
    way = []
    for nodes in tree[:-1]:
        first = rank // 8 * 8
        way.append(("".join(nodes[first:rank]), "".join(nodes[rank + 1 : first + 8])))
        rank //= 8
    return way


def expected(rows, now):
    """(doc_id, leaf, subroot, root, proof, folded_root, verified) for rows with distinct ids."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    of = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0)) for lang in langs}
    trees = {lang: levels([leaf(r) for r in of[lang]]) for lang in langs}
    top = levels([trees[lang][-1][0] for lang in langs])
    for i, lang in enumerate(langs):
        for rank, row in enumerate(of[lang]):
            way = beside(trees[lang], rank) + beside(top, i)
            folded = leaf(now[row[0]]) if row[0] in now else None
            for left, right in way if folded else []:
                folded = digest(left + folded + right)
            root = top[-1][0]
            yield row[0], leaf(row), trees[lang][-1][0], root, digest("".join(a + b for a, b in way)), folded, folded == root


@pytest.mark.parametrize("n", [1, 8, 9, 700])
def test_proofs_equal_trees_built_in_memory(spark, tmp_path, n):
    langs = [None, "de", "en", "en", "en", "en", "é", *(f"x{i}" for i in range(9))]
    rows = [(i * 3, "s" if i % 5 else None, langs[i % 16] if n > 9 else "en", i, None if i % 11 == 3 else f"Text – {i}" * (i % 7)) for i in range(n)]
    if n > 9:
        rows += [(None, None, None, None, None), (-5, "s", "lone", 1, "x" * 100_000)]
    now = {r[0]: r for r in rows if r[0] != 6}
    now[0] = (*rows[0][:4], "changed")
    frame = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(5)
    manifest = merkle.write_manifest(frame, str(tmp_path / "m"))
    got = merkle.check_documents(manifest, spark.createDataFrame(list(now.values()), SCHEMA.rsplit(", ", 2)[0])).collect()
    want = list(expected(rows, now))
    assert len(got) == len(want) and set(map(tuple, got)) == set(want)
    assert manifest.root.first()["digest"] == want[0][3]


def test_repeated_rows_are_leaves_of_their_own(spark, tmp_path):
    rows = [(1, "s", "en", 1, "a")] * 20 + [(None, "s", "en", 1, "b")] * 20 + [(1, "s", "en", 1, "c")]
    frame = spark.createDataFrame(rows, SCHEMA.rsplit(", ", 2)[0])
    manifest = merkle.write_manifest(frame, str(tmp_path / "m"))
    assert manifest.root.first()["digest"] == levels(sorted(leaf(r) for r in rows[20:40]) + sorted(leaf(r) for r in rows[:20] + rows[40:]))[-1][0]
    got = merkle.check_documents(manifest, frame.where("text != 'c'")).collect()
    assert len(got) == 41 and sum(r.verified for r in got) == 40


def test_an_empty_dataset_has_no_root(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    manifest = merkle.write_manifest(empty, str(tmp_path / "m"))
    assert manifest.root.count() == 0 and merkle.check_documents(manifest, empty).count() == 0
