"""The exports of several periods against plain counting."""

from __future__ import annotations

import collections

from conftest import data_dir
from pyspark.sql import functions as F

from wafscope.functions import iso_instant
from wafscope.queries import batch
from wafscope.sources.exports import read_events, read_export

TEXTS = ["attack_type", "severity", "client_ip", "country", "browser", "user_agent"]


def test_history(spark):
    folder = data_dir("sf0.001")
    past, current = read_export(spark, folder, "waf_events_past"), read_events(spark, folder)
    columns = [F.unix_micros(iso_instant("ts")).alias("t"), *[F.coalesce(c, F.lit("")).alias(c) for c in TEXTS]]
    rows = [("now", *r) for r in current.select(*columns).collect()]
    rows += [tuple(r) for r in past.select("export_date", *columns).collect()]
    first, now = {}, collections.Counter(r[4] for r in rows if r[0] == "now")
    for r in rows:
        first[r[4]] = min(first.get(r[4], r[1]), r[1])
    known = {r[4] for r in rows if r[0] != "now"}
    found = batch.new_attackers(spark, folder).withColumn("first_seen", F.unix_micros("first_seen")).collect()
    assert {tuple(r) for r in found} == {(ip, ip not in known, n, first[ip]) for ip, n in now.items()}

    most = collections.Counter()
    for (_, *event), n in collections.Counter(rows).items():
        most[tuple(event)] = max(most[tuple(event)], n)
    days = collections.Counter()
    for (t, _, severity, *_), n in most.items():
        if severity in ("info", "low", "medium", "high"):
            days[(t // 1_000_000 + 3 * 3600) // 86400, severity] += n   # Moscow is three hours ahead
    got = batch.attack_history(spark, folder).select(F.unix_date("day"), "severity", "num_of_events").collect()
    assert {(r[0], r[1]): r[2] for r in got} == days
