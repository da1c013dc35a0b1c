"""Stored tables with repeated and interrupted runs, and input once refused."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from wafscope.functions import iso_instant
from wafscope.functions.timestamps import strict_int, utc_text
from wafscope.plans import merge, runs
from wafscope.plans.export import export_user_agent_stats, read_user_agent_export
from wafscope.sources import csv_exports
from wafscope.streaming.events import event_stream, read_running, start_running_aggregate


def test_each_run_replaces_the_one_before(spark, scratch):
    for rows in (2, 1, 3):
        spark.range(rows).write.parquet(runs.new_run(spark, scratch))
        assert merge.read_table(spark, scratch).count() == rows
    assert len(runs.complete_runs(spark, scratch)) == 3


def test_leftovers_of_a_killed_run_are_not_read(spark, scratch):
    rows = spark.createDataFrame([(1, 5)], "k int, count bigint")
    assert merge.store_batch(spark, scratch, rows, "a/b c")
    for folder in (runs.new_run(spark, scratch), runs.new_run(spark, f"{scratch}/batch-x-78")):
        rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
    assert merge.merged_batches(spark, scratch) == ["a/b c"]
    assert merge.store_batch(spark, scratch, rows, "x") and not merge.store_batch(spark, scratch, rows, "a/b c")
    assert [tuple(r) for r in merge.read_batch_counts(spark, scratch, ["k"]).collect()] == [(1, 10)]
    with pytest.raises(FileNotFoundError):
        merge.read_table(spark, scratch)


def test_another_stream_may_not_write_to_the_same_totals(spark, scratch):
    row = [(1, "2026-01-01T00:00:00Z", "xss", "low", "1.1.1.1", "", "", "")]
    schema = ("line_no bigint, ts string, attack_type string, severity string, client_ip string, "
              "country string, browser string, user_agent string")
    spark.createDataFrame(row, schema).write.parquet(f"{scratch}/in")

    def run(checkpoint):
        start_running_aggregate(event_stream(spark, f"{scratch}/in"), ["severity"], [F.count("*").alias("n")],
                                f"{scratch}/out", f"{scratch}/{checkpoint}", available_now=True).awaitTermination()

    run("a")
    with pytest.raises(Exception, match="another stream"):
        run("b")
    assert read_running(spark, f"{scratch}/out").count() == 1


def test_long_fractions_and_padded_numbers(spark):
    row = spark.range(1).select(
        F.unix_micros(iso_instant(F.lit("2026-03-04T10:15:30.123456789012+03:00"))).alias("long"),
        F.unix_micros(iso_instant(F.lit("2026-03-04T07:15:30.123456Z"))).alias("short"),
        strict_int(F.lit("\t0000000028 \n"), "range").alias("days"),
        utc_text(F.lit("2026-03-04T10:15:30"), "Europe/Moscow").alias("utc"),
        utc_text(F.lit("no time"), "Europe/Moscow").alias("other")).first()
    assert row["long"] == row["short"] and row["days"] == 28
    assert (row["utc"], row["other"]) == ("2026-03-04T07:15:30Z", "no time")


def test_short_rows_and_quoted_line_breaks(spark, scratch):
    with open(f"{scratch}/rules.csv", "w", newline="") as out:
        out.write('line_no,protector,enabled,name,mode\n1,sql,True,"two\nlines",monitoring\n2,sql,True\n')
    rows = csv_exports.load_rules_csv(spark, f"{scratch}/rules.csv").orderBy("line_no").collect()
    assert [(r["name"], r["mode"]) for r in rows] == [("two\nlines", "monitoring"), ("", "")]


def test_export_keeps_line_breaks(spark, scratch):
    agents = ["a\nb", "a\rb", "a\r\nb", 'say "hi"; ', " plain ", "", "\r\n"]
    events = spark.createDataFrame([("x;y", a) for a in agents], "attack_type string, user_agent string")
    rows = export_user_agent_stats(events, f"{scratch}/out")
    expected = sorted(("x;y", a, 1) for a in agents)
    assert [tuple(r)[1:] for r in rows.orderBy("seq").collect()] == expected
    assert sorted(map(tuple, read_user_agent_export(spark, f"{scratch}/out").collect())) == expected
    found = []
    for part in sorted(glob.glob(f"{scratch}/out/part-*")):
        with open(part, newline="", encoding="utf-8") as lines:
            header, *body = csv.reader(lines, delimiter=";")
            assert header == ["EVENT_ID", "CLIENT_USERAGENT", "count"]
            found += [(a, b, int(n)) for a, b, n in body]
    assert found == expected
    export_user_agent_stats(events.limit(0), f"{scratch}/none")
    assert read_user_agent_export(spark, f"{scratch}/none").count() == 0


def test_export_of_many_parts_reads_back(spark, scratch):
    events = spark.range(3000).select(F.concat(F.lit("type "), F.col("id") % 7).alias("attack_type"),
                                      F.concat(F.lit('agent;"'), F.col("id") % 900).alias("user_agent"))
    rows = export_user_agent_stats(events, f"{scratch}/out", part_bytes=4096)
    parts = sorted(glob.glob(f"{scratch}/out/part-*"))
    assert 10 < len(parts) and all(os.path.getsize(p) < 3 * 4096 for p in parts)
    back = read_user_agent_export(spark, f"{scratch}/out")
    assert sorted(map(tuple, back.collect())) == [tuple(r)[1:] for r in rows.orderBy("seq").collect()]
    assert back.agg(F.sum("count")).first()[0] == 3000


def test_a_merge_compares_stored_rows_in_the_range_of_the_batch_alone(spark, scratch, capsys):
    spark.range(1000).selectExpr("id as line_no", "'old' as text").write.parquet(f"{scratch}/stored")
    stored = spark.read.parquet(f"{scratch}/stored").union(spark.createDataFrame([(None, "old")], "line_no long, text string"))
    batch = spark.createDataFrame([(i, "new") for i in (990, 995, 995, 1200)], "line_no long, text string")
    merged = merge._merged(stored, batch, "line_no")
    assert sorted(r["line_no"] for r in merged.where("text = 'new'").collect()) == [990, 995, 1200]
    assert merged.where("text = 'old'").count() == 999
    merged.explain()
    assert "GreaterThanOrEqual(line_no,990)" in capsys.readouterr().out
    assert merge._merged(stored, batch.limit(0), "line_no").count() == 1001
