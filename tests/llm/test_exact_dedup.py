"""Exact duplicates against plain grouping, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from wafscope.llm import exact_dedup


@pytest.mark.parametrize("values", [[], [0], [5, 5, 6, 1 << 40], list(range(1000)), [0] * 9])
def test_golomb_codes_give_the_numbers_back(values):
    code = exact_dedup.golomb_encode(np.array(values, np.int64))
    assert exact_dedup.golomb_decode(code, len(values)).tolist() == values


def test_golomb_codes_are_short():
    values = np.sort(np.random.default_rng(1).integers(0, 1 << 30, 1 << 20))
    assert len(exact_dedup.golomb_encode(values)) * 8 < 12.2 * len(values)


def made_up_rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [f"Text {i} ÄÖ" for i in range(40)] + ["", None]
    rows = [(i, rng.choice(texts), "x") for i in range(300)]
    rows += [(i, rng.choice(["text 1 ÄÖ", "TEXT 1 äÖ"]), "x") for i in range(300, 600)]
    return rows + [(i, f"alone {i}", "x") for i in range(600, 700)]


def plain_groups(rows: list[tuple]) -> dict:
    groups = {}
    for i, text, _ in rows:
        normal = "".join(c.lower() if c.isascii() else c for c in text or "")
        groups.setdefault(normal, []).append(i)
    return {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(normal.encode()).hexdigest())
            for normal, ids in groups.items() for i in ids}


@pytest.mark.parametrize("block", [7, exact_dedup.BLOCK])
def test_groups_equal_those_of_plain_grouping(spark, block):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string, keep_id string").repartition(5)
    found = exact_dedup.exact_duplicates(docs, block=block)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    rows = found.collect()
    assert len(rows) == 700
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == plain_groups(made_up_rows())


def test_one_of_several_rows_with_the_same_id_stays(spark):
    rows = [(1, "a"), (1, "a"), (None, "A"), (None, "b"), (None, "B"), (None, None)]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    got = sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found.collect()), key=str)
    assert got == sorted([(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (None, None, 2, True),
                          (None, None, 2, False), (None, None, 1, True)], key=str)


def test_empty_table_gives_an_empty_result(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], "doc_id string, text string")).count() == 0
