"""Written outputs: the user-agent export, CSV loading, the report commit, merges."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from tables import events, write_exports

from wafscope.operators.counts import user_agent_stats
from wafscope.operators.events import typed_events
from wafscope.plans import merge, runs
from wafscope.plans.export import export_user_agent_stats, read_user_agent_export
from wafscope.plans.report import read_report_table, report_tables, write_report
from wafscope.session import checkpoint_root
from wafscope.sources import csv_exports
from wafscope.sources.exports import read_events, read_meta, read_protectors, read_rules

# Made-up agents with separators, quotes, outer spaces, Cyrillic and a blank.
AGENTS = ["plain", "semi;colon", 'say "hi"', "  padded  ", "Яндекс.Браузер", "", "a,b"]


def test_user_agent_export_bytes(spark, tmp_path):
    rows = events([("2020-07-11T00:00:00Z", kind, "high", "192.0.2.1", "", "", ua)
                   for kind in ("xss", "sqli") for ua in AGENTS])
    src = write_exports(spark, str(tmp_path / "src"), rows)
    out = str(tmp_path / "export")
    returned = export_user_agent_stats(read_events(spark, src), out).orderBy("seq").collect()
    expected = sorted(((k, ua) for k in ("xss", "sqli") for ua in AGENTS),
                      key=lambda t: (t[0].encode(), t[1].encode()))
    assert [(r.EVENT_ID, r.CLIENT_USERAGENT) for r in returned] == expected
    assert [r.seq for r in returned] == list(range(1, len(expected) + 1))
    text = b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{out}/part-*.txt")))
    lines = text.split(b"\r\n")
    assert lines[0] == b"EVENT_ID;CLIENT_USERAGENT;count"
    body = [line for line in lines if line and line != lines[0]]
    assert b'sqli;"semi;colon";1' in body and b'sqli;"say ""hi""";1' in body
    assert b"sqli;  padded  ;1" in body and b"sqli;;1" in body and b"sqli;a,b;1" in body
    assert "sqli;Яндекс.Браузер;1".encode() in body
    back = read_user_agent_export(spark, out).collect()
    assert sorted(tuple(r) for r in back) == sorted((k, ua, 1) for k, ua in expected)
    # A second export to the same path replaces the first.
    export_user_agent_stats(read_events(spark, src).where(F.col("attack_type") == "xss"), out).count()
    assert read_user_agent_export(spark, out).count() == len(AGENTS)


def test_events_csv_binds_by_header(spark, tmp_path):
    path = tmp_path / "events.csv"
    # Made-up export: shuffled header, an extra column, quoting and CRLF line ends.
    path.write_bytes(
        b"CLIENT_USERAGENT,EXTRA,TIMESTAMP,EVENT_ID,LINE_NO,EVENT_SEVERITY,CLIENT_IP,"
        b"CLIENT_COUNTRY_NAME,CLIENT_BROWSER\r\n"
        b'"Mozilla ""x"", y",1,2020-07-11T00:00:00Z,sqli,7,high,192.0.2.1,"Korea, Republic of",'
        b"Firefox\r\n"
        + " a ,2,20200711T000000Z,xss,8, low,,Россия,\r\n".encode())
    rows = {r.line_no: r for r in csv_exports.load_events_csv(spark, str(path)).collect()}
    assert rows[7].user_agent == 'Mozilla "x", y' and rows[7].country == "Korea, Republic of"
    assert rows[8].user_agent == " a " and rows[8].severity == " low" and rows[8].client_ip == ""
    assert rows[8].country == "Россия" and rows[8].browser == ""
    assert rows[7].ts == rows[8].ts


def test_csv_without_line_column_numbers_file_order(spark, tmp_path):
    path = tmp_path / "rules.csv"
    lines = ["protector,enabled,name,mode"] + [f"m-{i % 3},True,rule {i},count"
                                               for i in range(50)]
    path.write_text("\r\n".join(lines) + "\r\n", encoding="utf-8")
    rows = csv_exports.load_rules_csv(spark, str(path)).orderBy("line_no").collect()
    assert [r.name for r in rows] == [f"rule {i}" for i in range(50)]
    assert [r.line_no for r in rows] == list(range(1, 51))
    assert rows[0].protector == "m_0"


def test_empty_meta_csv_fails(spark, tmp_path):
    path = tmp_path / "meta.csv"
    path.write_text("webapp_id,end_date,range,policy,webapp,start_date,line_no\n")
    with pytest.raises(Exception):
        csv_exports.load_meta_csv(spark, str(path)).collect()


def _exports(spark, folder):
    return (read_events(spark, folder), read_meta(spark, folder),
            read_protectors(spark, folder), read_rules(spark, folder))


def test_report_rerun_replaces_and_failure_leaves_nothing(spark, tmp_path):
    src = data_dir("sf0.001")
    out = str(tmp_path / "report")
    first = dict(write_report(spark, report_tables(*_exports(spark, src)), out).collect())
    assert first["attack_dynamics"] == 448 and first["header"] == 1
    assert read_report_table(spark, out, "top_ips").count() == first["top_ips"]
    tables = report_tables(*_exports(spark, src))
    tables["severity_counts"] = tables["severity_counts"].select(
        F.raise_error(F.lit("made-up failure")).alias("boom"))
    with pytest.raises(Exception):
        write_report(spark, tables, out)
    assert len(os.listdir(out)) == 1
    assert read_report_table(spark, out, "severity_counts").count() == 1
    second = dict(write_report(spark, report_tables(*_exports(spark, src)), out).collect())
    assert second == first
    assert len(runs.complete_runs(spark, out, "row_counts")) == 2


def test_upsert_is_idempotent_and_resumable(spark, tmp_path):
    raw = read_events(spark, data_dir("odd"))
    root = str(tmp_path / "upsert")
    first = typed_events(raw.where("line_no <= 30000"))
    second = typed_events(raw.where("line_no > 25000"))
    merge.upsert_events(spark, root, first)
    merge.upsert_events(spark, root, first)
    merge.upsert_events(spark, root, second)
    merge.upsert_events(spark, root, second)
    stored = merge.read_table(spark, root)
    assert stored.count() == raw.count()
    assert stored.exceptAll(typed_events(raw)).count() == 0


def test_count_merge_once_per_batch(spark, tmp_path):
    raw = read_events(spark, data_dir("odd"))
    root = str(tmp_path / "counts")
    keys = ["EVENT_ID", "CLIENT_USERAGENT"]
    parts = [raw.where(f"line_no % 3 = {i}") for i in range(3)]
    for i, part in enumerate(parts):
        assert merge.store_batch(spark, root, user_agent_stats(part), f"b{i}")
    assert not merge.store_batch(spark, root, user_agent_stats(parts[0]), "b0")
    assert merge.merged_batches(spark, root) == ["b0", "b1", "b2"]
    stored = merge.read_batch_counts(spark, root, keys)
    assert stored.exceptAll(user_agent_stats(raw)).count() == 0
    assert stored.count() == user_agent_stats(raw).count()


def test_report_over_unique_folder_names(spark, tmp_path):
    out = str(tmp_path / uuid.uuid4().hex)
    rows = events([("2020-07-11T00:00:00Z", "sqli", "high", "192.0.2.1", "", "", "")])
    src = write_exports(spark, str(tmp_path / "one"), rows)
    counts = dict(write_report(spark, report_tables(*_exports(spark, src)), out).collect())
    assert counts["top_countries"] == 0 and counts["attack_dynamics"] == 96


def test_load_time_transform(spark, tmp_path):
    path = tmp_path / "protectors.csv"
    path.write_text("line_no,enabled,nickname,name\r\n1,yes,sql-shield,SQL\r\n", encoding="utf-8")

    def exporter_flags(df):
        return df.withColumn("enabled", F.when(F.col("enabled") == "yes", F.lit("True"))
                             .otherwise(F.col("enabled")))

    row = csv_exports.load_protectors_csv(spark, str(path), transform=exporter_flags).first()
    assert (row.nickname, row.enabled) == ("sql_shield", True)


def test_merges_of_many_overlapping_batches(spark, tmp_path):
    raw = read_events(spark, data_dir("odd"))
    upserts, counts = str(tmp_path / "upserts"), str(tmp_path / "counts")
    keys = ["EVENT_ID", "CLIENT_USERAGENT"]
    edges = [1, 12000, 24000, 36000, 48000, 50001]
    for i in range(5):
        lo, hi = edges[i] - (500 if i else 0), edges[i + 1]
        part = raw.where((F.col("line_no") >= lo) & (F.col("line_no") < hi))
        merge.upsert_events(spark, upserts, typed_events(part))
        exact = raw.where((F.col("line_no") >= edges[i]) & (F.col("line_no") < hi))
        merge.store_batch(spark, counts, user_agent_stats(exact), f"b{i}")
        merge.store_batch(spark, counts, user_agent_stats(exact), f"b{i}")
    assert merge.read_table(spark, upserts).exceptAll(typed_events(raw)).count() == 0
    assert merge.read_table(spark, upserts).count() == raw.count()
    stored = merge.read_batch_counts(spark, counts, keys)
    assert stored.exceptAll(user_agent_stats(raw)).count() == 0
    assert stored.count() == user_agent_stats(raw).count()
    assert merge.merged_batches(spark, counts) == [f"b{i}" for i in range(5)]


def test_export_part_files_in_row_order(spark, tmp_path):
    out = str(tmp_path / "export")
    returned = export_user_agent_stats(read_events(spark, data_dir("sf0.01")), out, part_bytes=100_000)
    parts = sorted(glob.glob(f"{out}/part-*.txt"))
    assert len(parts) > 1
    rows = []
    for part in parts:
        rows += [tuple(r) for r in read_user_agent_export(spark, part).collect()]
    keys = [(a.encode(), u.encode()) for a, u, _ in rows]
    assert keys == sorted(keys)
    assert len(rows) == returned.count()
    by_seq = [(r.EVENT_ID, r.CLIENT_USERAGENT, r["count"]) for r in returned.orderBy("seq").collect()]
    assert by_seq == rows


def test_events_csv_rejects_bad_time_and_missing_column(spark, tmp_path):
    header = ("LINE_NO,TIMESTAMP,EVENT_ID,EVENT_SEVERITY,CLIENT_IP,CLIENT_COUNTRY_NAME,"
              "CLIENT_BROWSER,CLIENT_USERAGENT\r\n")
    bad = tmp_path / "bad.csv"
    # Made-up rows: the second has an hour that does not exist.
    bad.write_text(header + "1,2020-07-11T00:00:00Z,sqli,high,192.0.2.1,,,\r\n"
                   "2,2020-07-11T24:00:00Z,sqli,high,192.0.2.1,,,\r\n", encoding="utf-8")
    with pytest.raises(Exception, match="line 2"):
        csv_exports.load_events_csv(spark, str(bad)).collect()
    short = tmp_path / "short.csv"
    short.write_text("LINE_NO,TIMESTAMP,EVENT_ID\r\n1,2020-07-11T00:00:00Z,sqli\r\n",
                     encoding="utf-8")
    with pytest.raises(ValueError):
        csv_exports.load_events_csv(spark, str(short))


def test_report_from_csv_exports_equals_parquet_report(spark, tmp_path):
    from wafscope.plans.report import read_csv_report_exports, run_report

    src = data_dir("odd")
    paths = {}
    for name, header in (("waf_events", {"line_no": "LINE_NO", "ts": "TIMESTAMP",
                                         "attack_type": "EVENT_ID", "severity": "EVENT_SEVERITY",
                                         "client_ip": "CLIENT_IP", "country": "CLIENT_COUNTRY_NAME",
                                         "browser": "CLIENT_BROWSER", "user_agent": "CLIENT_USERAGENT"}),
                         ("webapp_meta", None), ("protectors", None), ("protector_rules", None)):
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if header:
            df = df.select(*[F.col(c).alias(h) for c, h in header.items()])
        paths[name] = str(tmp_path / f"{name}-csv")
        (df.write.option("header", "true").option("escape", '"').option("emptyValue", "")
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .option("lineSep", "\r\n").csv(paths[name]))
    exports = read_csv_report_exports(spark, paths["waf_events"], paths["webapp_meta"],
                                      paths["protectors"], paths["protector_rules"])
    out_csv, out_parquet = str(tmp_path / "from-csv"), str(tmp_path / "from-parquet")
    counts = dict(run_report(spark, exports, out_csv, ua_csv=str(tmp_path / "ua")).collect())
    expected = dict(write_report(spark, report_tables(*_exports(spark, src)), out_parquet).collect())
    assert counts == expected
    for name in counts:
        a = read_report_table(spark, out_csv, name)
        b = read_report_table(spark, out_parquet, name)
        if name == "protector_rules":
            a, b = a.select("nickname", "enabled", F.to_json("rules")), b.select(
                "nickname", "enabled", F.to_json("rules"))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert read_user_agent_export(spark, str(tmp_path / "ua")).count() == counts["user_agent_stats"]


def test_rows_are_numbered_across_files_and_splits(spark, tmp_path):
    """Rows of exports without a line column follow file order, however the files are cut and packed."""
    number = 0
    for file, rows in enumerate((40, 900, 300)):
        lines = [f'true,module,"rule {number + i}",block' for i in range(rows)]
        (tmp_path / f"{file}.csv").write_text("\n".join(["enabled,protector,name,mode", *lines]) + "\n")
        number += rows
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        raw = csv_exports.read_csv_text(spark, str(tmp_path))
        assert raw.rdd.getNumPartitions() > 3
        rows = csv_exports.bind_by_header(raw, csv_exports.RULE_HEADER)
        assert "rangepartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
        found = {r["line_no"]: r["name"] for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {i + 1: f"rule {i}" for i in range(number)}


@pytest.mark.parametrize("numbered", [True, False])
def test_csv_events_are_written_once_with_typed_times(spark, tmp_path, numbered):
    """Sections then parse no text; the numbers of unnumbered rows follow file order."""
    header = ("LINE_NO," if numbered else "") + ("TIMESTAMP,EVENT_ID,EVENT_SEVERITY,CLIENT_IP,CLIENT_COUNTRY_NAME,"
                                                 "CLIENT_BROWSER,CLIENT_USERAGENT")
    rows = [(f"{i + 1}," if numbered else "") + f"2026-03-04T10:00:{i:02d},type{i},high,1.1.1.1,,," for i in range(9)]
    (tmp_path / "events.csv").write_text("\n".join([header, *rows]) + "\n")
    before = set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    events = csv_exports.stage_events(csv_exports.read_csv_text(spark, str(tmp_path / "events.csv")), "Asia/Tokyo")
    assert len(set(os.listdir(checkpoint_root(spark).removeprefix("file:"))) - before) == 1
    got = events.select("line_no", "attack_type", F.unix_seconds("ts").alias("s")).orderBy("line_no").collect()
    start = 1772586000  # 2026-03-04 01:00 UTC
    assert [tuple(r) for r in got] == [(i + 1, f"type{i}", start + i) for i in range(9)]
    (tmp_path / "events.csv").write_text(f"{header}\n{rows[0].replace('2026-03-04T', 'soon ')}\n")
    with pytest.raises(Exception, match="unreadable event timestamp at line"):
        csv_exports.stage_events(csv_exports.read_csv_text(spark, str(tmp_path / "events.csv"))).collect()
