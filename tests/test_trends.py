"""Chains, rate shifts and distinct clients against plain versions."""

from __future__ import annotations

import collections
import itertools
import math
import random

import numpy as np
from conftest import data_dir
from pyspark.sql import functions as F

from wafscope.functions import iso_instant
from wafscope.operators import clients, trends
from wafscope.queries import batch
from wafscope.sources.exports import read_events, read_export


def _moscow_days(table, *columns):
    """Day number in Moscow, three hours ahead, of every event, and other columns."""
    micros = F.unix_micros(iso_instant("ts"))
    return [((r[0] // 1_000_000 + 3 * 3600) // 86400, *r[1:]) for r in table.select(micros, *columns).collect()]


def test_distinct_attackers_are_close_to_exact_counts(spark):
    folder = data_dir("sf0.01")
    rows = set(_moscow_days(read_events(spark, folder).union(
        read_export(spark, folder, "waf_events_past").drop("export_date")), "attack_type", "client_ip"))
    days = int(spark.read.parquet(f"{folder}/webapp_meta.parquet").orderBy("line_no").first()["range"])
    seen = collections.defaultdict(set)
    for day, kind, ip in rows:
        seen[kind, day].add(ip)
    found = batch.distinct_attackers(spark, folder).select(
        "attack_type", F.unix_date("day"), "clients", "clients_in_period").collect()
    assert {(r[0], r[1]) for r in found} == set(seen)
    for kind, day, one, several in found:
        period = set().union(*(seen.get((kind, d), set()) for d in range(day - days + 1, day + 1)))
        for estimate, true in ((one, len(seen[kind, day])), (several, len(period))):
            assert abs(estimate - true) <= max(1, 0.05 * true)


def test_sketches_do_not_change_when_an_export_is_added_again(spark):
    sketches = trends.daily_client_sketches(read_events(spark, data_dir("sf0.001")), "Europe/Moscow")
    once, twice = (trends.distinct_attackers(trends.merged_sketches(*x), 28) for x in ([sketches], [sketches] * 2))
    assert once.exceptAll(twice).count() == 0 and once.count() == twice.count()


def test_stretches_are_the_cheapest_of_all_cuts():
    rng = random.Random(6)
    for _ in range(60):
        counts = [rng.choice([0, 1, 2, 9, 40]) for _ in range(rng.randint(1, 9))]
        days, best = len(counts), None
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, days), k) for k in range(days)):
            edges = [0, *cuts, days]
            runs = [(a, b - a) for a, b in zip(edges, edges[1:])]
            sums = [sum(counts[a:a + n]) for a, n in runs]
            cost = sum(3 * math.log(days) - (s * math.log(s / n) if s else 0) for s, (_, n) in zip(sums, runs))
            key = (round(cost, 7), len(runs), [-n for _, n in runs])
            best = min(best or (key, runs), (key, runs))
        assert trends.level_stretches(np.array(counts)) == best[1]


def test_rate_shifts_cover_all_days_and_events(spark):
    events = read_events(spark, data_dir("sf0.01"))
    days = [d for d, in _moscow_days(events)]
    found = batch.attack_rate_shifts(spark, data_dir("sf0.01"))
    assert found.agg(F.sum("num_of_events")).first()[0] == events.count()
    spans = found.groupBy("attack_type").agg(F.sum(F.date_diff("last_day", "first_day") + 1).alias("n"))
    assert [r["n"] for r in spans.select("n").distinct().collect()] == [max(days) - min(days) + 1]


def test_chains_equal_a_plain_count(spark):
    rng = random.Random(8)
    kinds = ["scan", "Scan", "sqli", "xss", "я"]
    rows = [(i, f"2026-03-04T{rng.randrange(24):02d}:{rng.randrange(60):02d}:00Z", rng.choice(kinds), "high",
             f"ip{rng.randrange(40)}") for i in range(400)]
    raw = spark.createDataFrame(rows, "line_no long, ts string, attack_type string, severity string, client_ip string")
    sessions = [r["attack_types"] for r in clients.attack_sessions(raw).collect() if len(r["attack_types"]) > 1]
    held = collections.Counter(c for s in sessions for n in range(2, len(s) + 1) for c in itertools.combinations(s, n))
    least = len(sessions) / 20
    expected = sorted(((-n, [k.encode() for k in c]) for c, n in held.items() if n >= least))
    found = clients.attack_chains(raw, least_share=0.05).orderBy("rank").collect()
    assert len(expected) > 5 and [r["rank"] for r in found] == list(range(1, len(found) + 1))
    assert [(-r["num_of_sessions"], [k.encode() for k in r["chain"]]) for r in found] == expected
    assert all(math.isclose(r["share"], r["num_of_sessions"] / len(sessions)) for r in found)
    assert clients.attack_chains(raw.limit(0)).count() == 0
