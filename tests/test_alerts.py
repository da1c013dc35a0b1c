"""Escalation alerts: every edge of the hour, late rows, restarts and replays."""

from __future__ import annotations

import random

import duckdb
from compare import assert_same
from tables import EVENT_SCHEMA

from wafscope.queries import reference_sql
from wafscope.streaming import alerts
from wafscope.streaming import events as streams


def _made_up_events():
    rng = random.Random(9)
    rows = [("2026-03-04T10:00:00Z", "scan", "info", "a"), ("2026-03-04T11:00:00Z", "sqli", "high", "a"),
            ("2026-03-04T10:00:00Z", "scan", "info", "b"), ("2026-03-04T11:00:00.000001Z", "sqli", "high", "b"),
            ("2026-03-04T10:00:00Z", "scan", "info", "c"), ("2026-03-04T10:00:00Z", "sqli", "high", "c"),
            ("2026-03-04T10:00:00Z", "scan", "INFO", "d"), ("2026-03-04T10:30:00Z", "sqli", "high", "d")]
    for _ in range(1500):
        when = f"2026-03-04T{rng.randrange(24):02d}:{rng.choice([0, 20, 40]):02d}:00Z"
        rows.append((when, rng.choice(["scan", "xss", "sqli"]), rng.choice(["info", "low", "high", "HIGH"]),
                     rng.choice(["", *[f"ip{i}" for i in range(40)]])))
    rng.shuffle(rows)
    return [(i + 1, *row, "", "", "") for i, row in enumerate(rows)]


def test_alerts_of_a_stream_equal_those_of_all_rows(spark, scratch):
    rows = _made_up_events()
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(f"{scratch}/all")
    con = duckdb.connect()
    con.execute(f"SET TimeZone = 'UTC'; CREATE VIEW waf_events AS FROM read_parquet('{scratch}/all/*.parquet')")
    landing, root, checkpoint = (f"{scratch}/{x}" for x in ("landing", "alerts", "checkpoint"))
    seen = []
    for part in (rows[400:], rows[:200], rows[200:400]):
        spark.createDataFrame(part, EVENT_SCHEMA).repartition(2).write.mode("append").parquet(landing)
        alerts.start_escalation_alerts(streams.event_stream(spark, landing, max_files_per_trigger=1), root,
                                       checkpoint, available_now=True).awaitTermination()
        seen.append(alerts.escalation_alerts(spark, root).count())
    assert 0 < seen[0] <= seen[1] <= seen[2]
    found = alerts.escalation_alerts(spark, root).drop("line_no")
    assert assert_same(found, con, reference_sql("escalating_clients")) > 20
    # A micro-batch that runs again after a restart changes nothing.
    alerts._alert_on(root, checkpoint, 3_600_000_000)(spark.createDataFrame(rows, EVENT_SCHEMA), 0)
    assert_same(alerts.escalation_alerts(spark, root).drop("line_no"), con, reference_sql("escalating_clients"))


def test_only_steps_near_new_ones_are_looked_at(spark):
    """A client that is busy for days has new rows at both ends of them."""
    hour = 3600 * 1_000_000
    steps = spark.createDataFrame([("a", i * hour, True) for i in range(100)] + [("b", 0, True)],
                                  "ip string, t long, probe boolean")
    new = steps.where(f"ip = 'a' and t in (0, {99 * hour})")
    found = alerts._around(new, steps, hour).collect()
    assert sorted((r["ip"], r["t"] // hour) for r in found) == [("a", 0), ("a", 1), ("a", 98), ("a", 99)]
