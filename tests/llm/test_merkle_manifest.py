"""The manifest against trees built level by level; documents are made up here, some tampered with on purpose."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from shipflow.llm import merkle_manifest

COLUMNS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, tree string, `index` int, block int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][k : k + 2])) for k in range(0, len(levels[-1]), 2)])
    return levels


def path_of(levels, at):
    path = []
    for nodes in levels[:-1]:
        other = nodes[at ^ 1] if at ^ 1 < len(nodes) else ""
        path.append((other, "") if at % 2 else ("", other))
        at //= 2
    return path


def expected(rows):
    """doc_id, leaf, subroot, root and path of every row."""
    groups = defaultdict(list)
    for row in rows:
        groups[b"" if row[1] is None else b":" + row[1].encode()].append((-1 if row[0] is None else row[0], leaf(row), row[0]))
    trees = {g: levels_of([x[1] for x in sorted(groups[g], key=lambda x: x[:2])]) for g in sorted(groups)}
    top = levels_of([levels[-1][0] for levels in trees.values()])
    return sorted(
        (str(row[2]), row[1], trees[g][-1][0], top[-1][0], path_of(trees[g], at) + path_of(top, k))
        for k, g in enumerate(trees)
        for at, row in enumerate(sorted(groups[g], key=lambda x: x[:2]))
    )


def documents(spark):
    sizes = {"en": 37, "de": 16, "fr": 5, "Ünglish": 1, None: 3, "": 2}
    rows = [(100 * k + n * n, lang, f"text {n} ü" * (n % 4)) for k, (lang, size) in enumerate(sizes.items()) for n in range(size)]
    rows += [rows[3], rows[3], (None, "en", "no id"), (9999, "de", None), (9998, "de", "long " * 50_000)]
    return rows, spark.createDataFrame([(*row, "x", 1, 2) for row in rows], SCHEMA)


@pytest.mark.parametrize("block_levels", [2, 10])
def test_proofs_equal_trees_built_by_level(spark, block_levels):
    rows, docs = documents(spark)
    found = merkle_manifest.proofs(merkle_manifest.build_manifest(docs, COLUMNS, "lang", block_levels))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "path"]
    got = sorted((str(r[0]), r[1], r[2], r[3], [tuple(step) for step in r[4]]) for r in found.collect())
    assert got == expected(rows)


def test_changed_and_missing_documents_are_found(spark):
    rows = [(n, "en" if n % 3 else None, f"text {n}") for n in range(50)]
    before = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    manifest = merkle_manifest.build_manifest(before, COLUMNS, "lang")
    # Made up: document 7 altered, 8 moved to another language, 9 removed, 77 new.
    now = [(n, "de" if n == 8 else lang, "altered" if n == 7 else text) for n, lang, text in rows if n != 9] + [(77, "en", "new")]
    found = merkle_manifest.verify(spark.createDataFrame(now, before.schema), COLUMNS, manifest).collect()
    assert {r["doc_id"] for r in found} == set(range(50))
    assert {r["doc_id"] for r in found if not r["verified"]} == {7, 8, 9}
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found if r["doc_id"] != 9)
    assert [r["folded_root"] for r in found if r["doc_id"] == 9] == [None]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    manifest = merkle_manifest.build_manifest(empty, COLUMNS, "lang")
    assert merkle_manifest.verify(empty, COLUMNS, manifest).collect() == []
