"""Streaming sections end where the batch sections are, across a stop and restart."""

from __future__ import annotations

from compare import spark_rows
from conftest import data_dir
from pyspark.sql import functions as F

from wafscope.queries import batch
from wafscope.sources.exports import read_events, read_meta
from wafscope.streaming import events as streams
from wafscope.streaming import sections


def _land(spark, raw, landing, ranges):
    for lo, hi in ranges:
        raw.where((F.col("line_no") >= lo) & (F.col("line_no") < hi)).write.mode("append").parquet(landing)


def test_sections_survive_restart(spark, tmp_path):
    src = data_dir("sf0.001")
    raw = read_events(spark, src)
    landing = str(tmp_path / "landing")
    # Later line ranges arrive first, so earlier rows arrive late.
    first, second = [(3000, 6000), (1, 1500)], [(1500, 3000)]
    roots = {name: str(tmp_path / name) for name in ("sev", "inst", "ip", "types", "ua", "ingest")}
    starts = {
        "sev": lambda ev, cp: sections.start_severity_totals(ev, roots["sev"], cp, available_now=True),
        "inst": lambda ev, cp: sections.start_instant_totals(ev, roots["inst"], cp, available_now=True),
        "ip": lambda ev, cp: sections.start_key_totals(ev, "client_ip", "ip", roots["ip"], cp,
                                                      available_now=True),
        "types": lambda ev, cp: sections.start_type_severity_totals(ev, roots["types"], cp,
                                                                   available_now=True),
        "ua": lambda ev, cp: sections.start_user_agent_totals(ev, roots["ua"], cp, available_now=True),
        "ingest": lambda ev, cp: streams.start_ingest(ev, roots["ingest"], cp, available_now=True),
    }
    for ranges in (first, second):
        _land(spark, raw, landing, ranges)
        for name, start in starts.items():
            query = start(streams.event_stream(spark, landing, max_files_per_trigger=1),
                          str(tmp_path / f"checkpoint-{name}"))
            query.awaitTermination()
    same = [
        (sections.severity_counts_from_totals(spark, roots["sev"]), batch.severity_counts(spark, src)),
        (sections.attack_dynamics_from_totals(spark, roots["inst"], read_meta(spark, src)),
         batch.attack_dynamics(spark, src)),
        (sections.top_from_totals(spark, roots["ip"], "ip"), batch.top_attacker_ips(spark, src)),
        (sections.attacks_by_type_from_totals(spark, roots["types"]), batch.attacks_by_type(spark, src)),
        (sections.user_agent_stats_from_totals(spark, roots["ua"]), batch.user_agent_stats(spark, src)),
        (spark.read.parquet(roots["ingest"]), batch.events_typed(spark, src)),
    ]
    for streamed, batched in same:
        assert sorted(spark_rows(streamed), key=repr) == sorted(spark_rows(batched), key=repr)


def test_replayed_batch_is_not_applied_twice(spark, tmp_path):
    root = str(tmp_path / "totals")
    (tmp_path / "metadata").write_text('{"id":"made-up-stream"}')  # as a stream's checkpoint has it
    apply = streams._store_totals(root, ["k"], [F.sum("n").alias("n")], str(tmp_path))
    schema = "k string, n bigint"
    apply(spark.createDataFrame([("a", 2), ("b", 1)], schema), 0)
    apply(spark.createDataFrame([("a", 3), ("a", 2)], schema), 1)
    apply(spark.createDataFrame([("a", 99)], schema), 1)  # a replay of batch 1
    got = sorted(tuple(r) for r in streams.read_running(spark, root).collect())
    assert got == [("a", 2), ("a", 5), ("b", 1)]
