"""The stages of the corpus pipeline, each on documents made up here, and the whole run."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from shipflow.llm import decontamination

SCHEMA = "doc_id long, text string, n_lines int, n_chars long"
SHARED = "This line stands in many documents"


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(["river", "stone", "garden", "letter", "winter", "market", "bridge", "music"]) + str(rng.randrange(99)) for _ in range(words))


def junk(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("#%$@!") for _ in range(4)) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled good and junk texts, and two benchmark items."""
    path = str(tmp_path_factory.mktemp("tables"))
    texts = [(n, prose(n) if n % 2 else junk(n), 77, 0) for n in range(1000, 1060)]
    odd = [(1, None, 77, None), (2, "", 77, 0), (3, prose(3), 77, 0), (4, prose(3), 77, 0), (5, f"{prose(5)} the very secret item {prose(6)}", 77, 0)]
    odd += [(6 + k, f"{prose(7 + k)}\n{SHARED}", 77, 0) for k in range(3)]
    spark.createDataFrame(texts + odd, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(n, n % 2, 0) for n, *_ in texts], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("short", "the very Secret item"), ("none", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_do_their_work_and_keep_other_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = {r["doc_id"] for r in docs.collect()}
    stages = dict(corpus_pipeline.STAGES)
    left = {}
    for name in ("keep good texts", "drop shared lines", "drop near copies", "drop benchmark leaks"):
        found = stages[name](spark, docs, folder)
        assert found.schema.simpleString() == docs.schema.simpleString()
        left[name] = {r["doc_id"]: r for r in found.collect()}
        assert {r["n_lines"] for r in left[name].values()} == {77}
        assert stages[name](spark, docs.limit(0), folder).count() == 0
    assert every - left["keep good texts"].keys() - {1, 2} == {n for n in range(1000, 1060) if n % 2 == 0}
    lines = left["drop shared lines"]
    assert lines.keys() == every and [n for n, r in lines.items() if SHARED in r["text"]] == [8]
    assert lines[6]["n_chars"] == len(lines[6]["text"]) == len(prose(7))
    assert every - left["drop near copies"].keys() == {4}
    assert every - left["drop benchmark leaks"].keys() == {5}


def test_run_encodes_what_is_left(spark, folder):
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert found.keys() - {1, 2} == {3, 6, 7, 8} | {n for n in range(1000, 1060) if n % 2}
    assert all(r["n_ids"] == len(r["ids"]) > 0 for n, r in found.items() if n > 2)


def test_short_items_are_found_where_they_stand(spark):
    docs = spark.createDataFrame([(1, "so A b\tC d e"), (2, "a b c"), (3, "c a b x d a b"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([("four", "a b c d"), ("two", "A B"), ("none", " ")], "item_id string, text string")
    found = sorted(tuple(r) for r in decontamination.find_leaks(docs, items).collect())
    assert found == [(1, "four", 1.0, 1, 4), (1, "two", 1.0, 1, 2), (2, "two", 1.0, 0, 2), (3, "two", 1.0, 1, 2)]
