"""Runs in texts against a plain search, on word sequences made up for the tests."""

from __future__ import annotations

import random
import time

import pyarrow as pa
import pytest

from wafscope.llm.periodic_runs import find_runs, mark_runs
from wafscope.llm.text import Words


def plain_runs(words: list[str], least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = period
        while i < len(words):
            first = i
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            length = i - first + period
            if i > first and length >= max(least_words, least_periods * period):
                found.setdefault((first - period, length), period)
            i += i == first
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(rng: random.Random) -> list[str]:
    letters, words = "abcdefgh"[:rng.choice([1, 2, 3, 8])], []
    while len(words) < rng.choice([0, 1, 5, 40, 200]):
        words += [rng.choice(letters) for _ in range(rng.randint(1, 30))] * rng.choice([1, 1, 2, 3, 5])
        words = words[:len(words) - rng.randint(0, 2)]
    return words


@pytest.mark.parametrize("least_words, least_periods", [(24, 3), (1, 2)])
def test_runs_equal_those_of_a_plain_search(least_words, least_periods):
    rng = random.Random(3)
    for _ in range(100):
        docs = [made_up_words(rng) for _ in range(6)]
        found = find_runs(Words(pa.array([" ".join(d) for d in docs])), least_words, least_periods)
        runs = [[] for _ in docs]
        for doc, *run in zip(*(x.tolist() for x in found)):
            runs[doc].append(tuple(run))
        assert [sorted(r) for r in runs] == [plain_runs(d, least_words, least_periods) for d in docs]


def test_long_repetitive_texts_take_time_in_proportion():
    texts = ["a " * 300_000, ("a " * 20_000 + "x ") * 5]
    start = time.perf_counter()
    doc, first, length, period = find_runs(Words(pa.array(texts)))
    assert time.perf_counter() - start < 60
    assert (doc.tolist()[0], first[0], length[0], period[0]) == (0, 0, 300_000, 1)
    assert (0, 100_005, 20_001) in set(zip(first[1:].tolist(), length[1:].tolist(), period[1:].tolist()))


def test_texts_keep_the_first_period_of_each_run(spark):
    rows = [(1, "start " + "x y z " * 10 + "end", "old"), (2, None, "old"), (3, "", "old"), (3, "a\tb\n a b", "old"),
            (None, "é " * 24, "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = mark_runs(docs)
    assert found.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    got = {(r["doc_id"], r["n_words"]): (r["collapsed"], [tuple(x) for x in r["runs"]]) for r in found.collect()}
    assert got == {(1, 32): ("start x y z end", [(1, 30, 3)]), (2, 0): ("", []), (3, 0): ("", []),
                   (3, 4): ("a b a b", []), (None, 24): ("é", [(0, 24, 1)])}
    assert mark_runs(docs.limit(0)).count() == 0
