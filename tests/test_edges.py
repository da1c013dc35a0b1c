"""Edge cases of the report semantics, each on small tables built here."""

from __future__ import annotations

import uuid

import pytest
from conftest import data_dir
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from tables import ONE_DAY_META, events, write_exports

from wafscope.functions import MODE_LABELS
from wafscope.queries import batch

FAILURES = (PySparkException, Py4JJavaError)


def folder(spark, tmp_path, rows, **tables):
    return write_exports(spark, str(tmp_path / uuid.uuid4().hex), rows, **tables)


def meta_with_range(days: str):
    row = list(ONE_DAY_META[0])
    row[3] = days
    return [tuple(row)]


def event(ts, kind="sqli", sev="high", ip="192.0.2.1", cn="France", br="Firefox", ua="ua"):
    return (ts, kind, sev, ip, cn, br, ua)


@pytest.mark.parametrize("days,bins", [("0", 24), ("6", 24), ("7", 28), (" 28 ", 112)])
def test_bin_count(spark, tmp_path, days, bins):
    path = folder(spark, tmp_path, events([event("2020-07-11T00:00:00Z")]),
                  meta=meta_with_range(days))
    assert tuple(batch.bin_count(spark, path).first()) == (int(days), bins)


def test_one_instant_lands_in_middle_bin(spark, tmp_path):
    rows = events([event("2020-07-11T10:00:00Z"), event("2020-07-11T13:00:00+03:00", sev="low")])
    path = folder(spark, tmp_path, rows)
    bins = batch.attack_time_bins(spark, path).orderBy("bin").collect()
    assert (bins[-1].bin_end - bins[0].bin_start).total_seconds() == 1.0
    placed = {r.bin for r in batch.event_bin_assignment(spark, path).collect()}
    assert placed == {12}


def test_latest_event_in_last_bin(spark, tmp_path):
    rows = events([event("2020-07-11T00:00:00Z"), event("2020-07-11T00:00:07Z"),
                   event("2020-07-11T00:00:05Z")])
    path = folder(spark, tmp_path, rows)
    got = {r.line_no: r.bin for r in batch.event_bin_assignment(spark, path).collect()}
    assert got == {1: 0, 2: 23, 3: 17}  # 5 * 24 div 7 = 17


def test_bins_sum_to_counters(spark):
    path = data_dir("odd")
    counters = batch.severity_counts(spark, path).first().asDict()
    sums = {r.severity: r.total for r in batch.attack_dynamics(spark, path)
            .groupBy("severity").sum("num_of_events").withColumnRenamed("sum(num_of_events)", "total")
            .collect()}
    for level, total in sums.items():
        assert counters[f"num_of_{level}_attacks"] == total


def test_ties_keep_smallest_keys(spark, tmp_path):
    rows = events([event("2020-07-11T00:00:00Z", ip=f"198.51.100.{i}") for i in range(12)])
    path = folder(spark, tmp_path, rows)
    ips = [r.ip for r in batch.top_attacker_ips(spark, path).orderBy("rank").collect()]
    assert ips == sorted(f"198.51.100.{i}" for i in range(12))[:10]


@pytest.mark.parametrize("num_types,others", [(10, None), (11, 1), (20, 10)])
def test_others_row(spark, tmp_path, num_types, others):
    rows = events([event("2020-07-11T00:00:00Z", kind=f"type{i:02d}") for i in range(num_types)])
    path = folder(spark, tmp_path, rows)
    got = batch.attacks_by_type(spark, path).orderBy("rank").collect()
    tail = [r for r in got if r.is_others]
    if others is None:
        assert not tail and len(got) == num_types
    else:
        assert len(got) == 11 and tail[0].num_of_events == others
        assert (tail[0].rank, tail[0].attack_type, tail[0].severity) == (11, "Others", "INFO")
    assert sum(r.num_of_events for r in got) == num_types


def test_real_type_named_others(spark, tmp_path):
    rows = events([event("2020-07-11T00:00:00Z", kind="Others"),
                   event("2020-07-11T00:00:00Z", kind="Others")]
                  + [event("2020-07-11T00:00:00Z", kind=f"t{i:02d}") for i in range(10)])
    path = folder(spark, tmp_path, rows)
    got = batch.attacks_by_type(spark, path).orderBy("rank").collect()
    assert (got[0].attack_type, got[0].is_others) == ("Others", False)
    assert (got[-1].attack_type, got[-1].is_others, got[-1].num_of_events) == ("Others", True, 1)


def test_severity_chosen_by_first_appearance(spark, tmp_path):
    rows = events([event("2020-07-11T00:00:00Z", sev="high"), event("2020-07-11T00:00:01Z", sev=" low"),
                   event("2020-07-11T00:00:02Z", sev="high")])
    path = folder(spark, tmp_path, rows)
    row = batch.attack_type_severity(spark, path).first()
    assert (row.severity, row.severity_label) == (" low", " LOW")


def test_blank_rules(spark, tmp_path):
    rows = events([event("2020-07-11T00:00:00Z", ip="", cn=" ", br=""),
                   event("2020-07-11T00:00:00Z", cn=None, br=None, ua=None),
                   event("2020-07-11T00:00:00Z", cn="", ua=None)])
    path = folder(spark, tmp_path, rows)
    assert tuple(batch.blank_field_counts(spark, path).first()) == (3, 1, 2, 2, 2, 2)
    assert [tuple(r) for r in batch.country_counts(spark, path).collect()] == [(" ", 1)]
    assert sorted(tuple(r) for r in batch.client_ip_counts(spark, path).collect()) == [
        ("", 1), ("192.0.2.1", 2)]
    assert sorted(tuple(r) for r in batch.user_agent_stats(spark, path).collect()) == [
        ("sqli", "", 2), ("sqli", "ua", 1)]


def test_malformed_times_listed_and_fatal(spark, tmp_path):
    rows = events([event("2020-07-11T00:00:00Z"), event("2020-07-11T24:00:00Z"),
                   event("2020-W28-6T00:00:00Z"), event(" 2020-07-11T00:00:00Z"),
                   event("20200711T000000Z")])
    path = folder(spark, tmp_path, rows)
    bad = sorted(r.line_no for r in batch.malformed_event_timestamps(spark, path).collect())
    assert bad == [2, 3, 4]
    with pytest.raises(FAILURES):
        batch.events_typed(spark, path).collect()


def test_time_forms_name_the_same_instant(spark, tmp_path):
    forms = ["2026-03-04T10:15:30+03:00", "2026-03-04T10:15:30+0300", "2026-03-04T07:15:30Z",
             "20260304T071530Z", "2026-03-04T07:15:30", "2026-03-04T12:45:30+05:30"]
    path = folder(spark, tmp_path, events([event(f) for f in forms]))
    micros = {r.epoch_us for r in batch.event_epoch_micros(spark, path).collect()}
    assert micros == {1772608530000000}
    local = {r.local_ts.isoformat() for r in batch.event_local_time(spark, path).collect()}
    assert local == {"2026-03-04T10:15:30"}


def test_empty_events(spark, tmp_path):
    path = folder(spark, tmp_path, [])
    assert tuple(batch.severity_counts(spark, path).first()) == (0, 0, 0, 0)
    assert batch.attack_dynamics(spark, path).count() == 0
    assert batch.top_attacker_ips(spark, path).count() == 0
    assert batch.attacks_by_type(spark, path).count() == 0


def test_empty_meta_is_an_error(spark, tmp_path):
    path = folder(spark, tmp_path, events([event("2020-07-11T00:00:00Z")]), meta=[])
    with pytest.raises(FAILURES):
        batch.meta_first_row(spark, path).collect()


def test_period_in_its_own_offset(spark, tmp_path):
    meta = [(2, "b" * 24, "2026-03-08 00:00:00+05:30", "7", "Strict", "late.example",
             "2026-03-01 00:00:00+05:30"),
            (1, "a" * 24, "2026-03-29 00:00:00-03:00", "28", "Default", "first.example",
             "2026-03-01 00:00:00-03:00")]
    path = folder(spark, tmp_path, events([event("2026-03-01T00:00:00Z")]), meta=meta)
    assert tuple(batch.report_header(spark, path).first()) == (
        "first.example", "01.03.2026", "29.03.2026")
    parsed = {r.line_no: r for r in batch.meta_period_parse(spark, path).collect()}
    assert str(parsed[2].start_date) == "2026-03-01" and parsed[2].range_days == 7


def test_protector_states(spark, tmp_path):
    protectors = [(1, "True", "rate-limit", "Rate"), (2, "True", "json", "JSON"),
                  (3, "False", "csp", "CSP"), (4, "true", "cors", "CORS"),
                  (5, "False", "rate_limit", "Rate again"), (6, "True", "Dir-Scan", "Dirs")]
    rules = [(1, "csp", "True", "r1", "block_request"), (2, "dir_scan", "True", "r2", "sanitize"),
             (3, "Dir-Scan", "True", "r3", "Block_Request"), (4, "Dir_Scan", "False", "r4", "count"),
             (5, "Dir-Scan", "True", "r3", "Block_Request"), (6, "ghost", "True", "r5", "n/a"),
             (7, "rate-limit", "True", "r6", "monitoring")]
    path = folder(spark, tmp_path, events([event("2020-07-11T00:00:00Z")]),
                  protectors=protectors, rules=rules)
    got = {r.nickname: r for r in batch.protector_rules(spark, path).collect()}
    assert set(got) == {"rate_limit", "json", "csp", "cors", "Dir_Scan"}
    assert got["rate_limit"].enabled is False and got["rate_limit"].rules is None
    assert got["json"].rules == [] and got["csp"].rules is None and got["cors"].rules is None
    assert [(r.line_no, r.mode_label) for r in got["Dir_Scan"].rules] == [
        (3, "Block_Request"), (5, "Block_Request")]
    orphans = sorted(r.line_no for r in batch.orphan_rules(spark, path).collect())
    assert orphans == [2, 6]
    dup = batch.duplicate_protector_keys(spark, path).first()
    assert (dup.nickname, dup.num_rows, dup.first_line_no, dup.last_line_no, dup.enabled) == (
        "rate_limit", 2, 1, 5, False)
    keys = {r.context_key: r.num_rules for r in batch.protector_context_keys(spark, path).collect()}
    assert keys == {"rate_limit_enabled": None, "json_enabled": None, "csp_enabled": None,
                    "cors_enabled": None, "Dir_Scan_enabled": None, "json_rules": 0,
                    "Dir_Scan_rules": 2}


def test_mode_labels(spark, tmp_path):
    rules = [(i + 1, "sql-shield", "True", f"r{i}", mode)
             for i, mode in enumerate(list(MODE_LABELS) + ["custom_action", ""])]
    path = folder(spark, tmp_path, events([event("2020-07-11T00:00:00Z")]), rules=rules)
    got = {r.mode: r.mode_label for r in batch.rule_mode_labels(spark, path).collect()}
    assert got == {**MODE_LABELS, "custom_action": "custom_action", "": ""}


def test_source_zone_for_times_without_offset(spark):
    from pyspark.sql import functions as F

    from wafscope.functions import iso_instant

    df = spark.createDataFrame([("2026-03-04T10:15:30",), ("20260304T101530",),
                                ("2026-03-04T10:15:30+03:00",)], "ts string")
    got = df.select(F.unix_micros(iso_instant("ts", "Europe/Moscow")).alias("us")).collect()
    assert {r.us for r in got} == {1772608530000000}


def test_hourly_profile_boundaries(spark, tmp_path):
    from wafscope.operators.timeline import hourly_severity_profile
    from wafscope.sources.exports import read_events

    rows = events([event("2026-03-04T06:29:59.999999Z"), event("2026-03-04T06:30:00Z"),
                   event("1969-12-31T23:59:59.5Z"), event("2026-03-04T12:00:00+05:30", sev="low")])
    path = folder(spark, tmp_path, rows)
    got = {(r.hour, r.severity): r.num_of_events
           for r in hourly_severity_profile(read_events(spark, path), "Asia/Kolkata").collect()
           if r.num_of_events}
    assert got == {(11, "high"): 1, (12, "high"): 1, (5, "high"): 1, (12, "low"): 1}
    assert hourly_severity_profile(read_events(spark, path)).count() == 96


def test_bins_exact_beyond_64_bit_products(spark, tmp_path):
    import datetime as dt

    # Made-up events spanning two centuries, with a 1000-day period: n * span overflows 64 bits.
    stamps = ["1900-01-01T00:00:00Z", "2100-12-31T23:59:59.999999Z", "1999-12-31T23:59:59Z",
              "2026-03-04T10:15:30+03:00", "1970-01-01T00:00:00.000001Z", "1950-06-15T12:00:00Z"]
    path = folder(spark, tmp_path, events([event(s) for s in stamps]),
                  meta=meta_with_range("1000"))
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

    def micros(text):
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        return (value - epoch) // dt.timedelta(microseconds=1)

    ts = [micros(s) for s in stamps]
    lo, hi, n = min(ts), max(ts), 4000
    assert (hi - lo) * n > 2 ** 63
    expected = {i + 1: min((t - lo) * n // (hi - lo), n - 1) for i, t in enumerate(ts)}
    got = {r.line_no: r.bin for r in batch.event_bin_assignment(spark, path).collect()}
    assert got == expected
    from pyspark.sql import functions as F

    starts = dict(batch.attack_time_bins(spark, path)
                  .select("bin", F.unix_micros("bin_start")).collect())
    assert starts[1234] == lo + 1234 * (hi - lo) // n
    assert starts[n - 1] == lo + (n - 1) * (hi - lo) // n
