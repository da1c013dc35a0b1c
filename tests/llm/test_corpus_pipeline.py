"""The stages from raw documents to shards, on a corpus made up for the test with odd rows in it."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghijklmno", k=rng.randint(3, 9))) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(40)]
    question = " ".join(rng.choices(words, k=14))
    texts += [texts[0], texts[1].replace(" ", "  ", 3), f"{texts[2]} {question} end", "short text", "", None, "12 34"]
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 2}", len(text or "")) for i, text in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", question), ("q2", None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def test_stages_drop_what_they_name_and_nothing_else(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def ids(table):
        assert table.columns == docs.columns
        return {r["doc_id"] for r in table.select("doc_id").collect()}

    every = set(range(47))
    told = stages["language"](spark, docs, corpus)
    assert ids(told) == every - {44, 45, 46}               # no letters
    assert told.where("lang is null").count() == 0
    assert ids(stages["near-duplicates"](spark, docs, corpus)) == every - {40, 41, 42}
    assert ids(stages["decontamination"](spark, docs, corpus)) == every - {42}


def test_the_whole_run_returns_shards_of_kept_documents(spark, corpus):
    found = corpus_pipeline.run(spark, corpus)
    assert {"doc_id", "text", "shard", "slot"} <= set(found.columns)
    rows = found.select("doc_id", "shard", "slot").collect()
    assert rows and {r["doc_id"] for r in rows} <= set(range(40)) | {43}
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows)
