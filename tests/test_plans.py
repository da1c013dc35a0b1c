"""Physical plans: filters and columns reach the scan, no Python in exact paths."""

from __future__ import annotations

import pytest
from conftest import data_dir

from wafscope.operators.events import typed_events
from wafscope.queries import batch
from wafscope.sources import csv_exports
from wafscope.sources.exports import read_events


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_pushed_to_scan(spark):
    text = plan(batch.severity_filter(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(severity), EqualTo(severity,high)]" in text
    assert "ReadSchema: struct<line_no:bigint,attack_type:string,severity:string,client_ip:string>" in text


def test_ranking_reads_one_column(spark):
    text = plan(batch.top_attacker_ips(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<client_ip:string>" in text
    assert "TakeOrderedAndProject" in text


def test_per_group_top_k_limits_before_shuffle(spark):
    text = plan(batch.top_ips_per_attack_type(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("name", [
    "attack_dynamics", "attacks_by_type", "top_ips_by_severity", "user_agent_stats",
    "events_typed", "protector_rules", "duplicate_event_rows", "attack_type_dynamics",
    "approx_user_agent_heavy_hitters", "hourly_severity_profile"])
def test_no_python_in_exact_queries(spark, name):
    text = plan(getattr(batch, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


@pytest.mark.parametrize("name", ["attack_dynamics", "attack_type_dynamics"])
def test_timelines_parse_no_time_in_a_filter(spark, name):
    conditions = [line for line in plan(getattr(batch, name)(spark, data_dir("sf0.001"))).splitlines()
                  if "Filter " in line]
    assert not [line for line in conditions if "gettimestamp" in line.lower()]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_the_jvm_compiles_the_code_that_types_events(spark, zone):
    """It leaves methods of more than 8,000 bytes to its interpreter."""
    typed = typed_events(read_events(spark, data_dir("sf0.001")), zone)
    stages = typed._jdf.queryExecution().debug().codegenToSeq()
    assert all(stages.apply(i)._3().maxMethodCodeSize() <= 8000 for i in range(stages.size()))


def test_numbering_an_export_shuffles_no_events(spark, tmp_path):
    """Large exports: tables that Spark finds too big to broadcast by itself."""
    path = str(tmp_path / "events")
    read_events(spark, data_dir("sf0.001")).drop("line_no").withColumnsRenamed(
        {column: title for title, column in csv_exports.EVENT_HEADER.items()}).write.csv(path, header=True)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(csv_exports.stage_events(csv_exports.read_csv_text(spark, path)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
