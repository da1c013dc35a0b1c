"""Distributed numbering and bounded-memory sketches against brute force."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from wafscope.operators.ranking import ordered_index
from wafscope.operators.sketches import (approx_top_k, decode_keys, encode_keys,
                                        heavy_hitters)


def test_ordered_index_is_dense_and_ordered(spark):
    rng = random.Random(7)
    keys = [(rng.choice(["a", "b", "Б", "", " a"]), rng.randrange(1000), i) for i in range(3000)]
    df = spark.createDataFrame(keys, "k string, v int, id int").repartition(13)
    numbered = ordered_index(df, [F.asc("k"), F.desc("v"), F.asc("id")], "seq", num_partitions=7)
    rows = numbered.collect()
    assert sorted(r.seq for r in rows) == list(range(1, 3001))
    by_seq = [(r.k, r.v, r.id) for r in sorted(rows, key=lambda r: r.seq)]
    assert by_seq == sorted(keys, key=lambda t: (t[0].encode(), -t[1], t[2]))


def test_ordered_index_of_nothing(spark):
    empty = spark.createDataFrame([], "k string")
    assert ordered_index(empty, [F.asc("k")], "seq").count() == 0


def _skewed(n):
    """A hot key with a third of the rows, a few warm keys and a long tail (made up)."""
    rng = random.Random(11)
    rows = []
    for i in range(n):
        r = rng.random()
        if r < 1 / 3:
            rows.append(("hot",))
        elif r < 0.5:
            rows.append((f"warm{rng.randrange(5)}",))
        else:
            rows.append((f"tail{rng.randrange(n)}",))
    return rows


def test_approx_top_k_error_bounds(spark):
    rows = _skewed(40000)
    df = spark.createDataFrame(rows, "key string").repartition(6)
    true = Counter(r[0] for r in rows)
    got = approx_top_k(df, ["key"], k=10, error=0.0005).collect()
    n = len(rows)
    tenth = sorted(true.values(), reverse=True)[9]
    returned = {r.key for r in got}
    for r in got:
        assert 0 <= true[r.key] - r.est_events <= 0.0005 * n
    for key, count in true.items():
        if count > tenth + 0.001 * n:
            assert key in returned
    assert [r.rank for r in got] == list(range(1, 11))


def test_heavy_hitters_bounds_with_small_capacity(spark):
    rows = _skewed(20000)
    df = spark.createDataFrame(rows, "key string").repartition(4)
    true = Counter(r[0] for r in rows)
    n = len(rows)
    got = {r.key: r.est_events for r in heavy_hitters(df, ["key"], support=0.05, error=0.01).collect()}
    for key, count in true.items():
        if count >= 0.05 * n:
            assert key in got
    for key, est in got.items():
        assert true[key] >= 0.03 * n
        assert abs(true[key] - est) <= 0.01 * n


def test_approx_top_k_with_evenly_spread_keys(spark):
    # Every key once (made-up keys): the summary must still name ten of them.
    df = spark.createDataFrame([(f"k{i:05d}",) for i in range(30000)], "key string").repartition(3)
    got = approx_top_k(df, ["key"], k=10, error=0.001).collect()
    assert len(got) == 10 and len({r.key for r in got}) == 10
    assert all(0 <= 1 - r.est_events <= 0.001 * 30000 for r in got)
    assert [r.rank for r in got] == list(range(1, 11))


def test_key_encoding_round_trip(spark):
    # Made-up keys with the separator, digits, empty text and Cyrillic inside.
    rows = [("1:a", "b:2"), ("", "x"), ("Я:", ""), ("12", "3:4:5")]
    df = spark.createDataFrame(rows, "a string, b string")
    back = df.select(encode_keys(["a", "b"]).alias("k")).select(
        *decode_keys(F.col("k"), ["a", "b"])).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


def test_heavy_hitter_pairs(spark):
    rows = [("sqli", "ua-1")] * 300 + [("xss", "ua-1")] * 200 + [
        ("sqli", f"tail-{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "attack_type string, user_agent string").repartition(5)
    got = {(r.attack_type, r.user_agent): r.est_events
           for r in heavy_hitters(df, ["attack_type", "user_agent"], 0.1, 0.01).collect()}
    assert got == {("sqli", "ua-1"): 300, ("xss", "ua-1"): 200}
