"""Properties and independent cross-checks: numpy's histogram, Python's datetime."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from compare import duck
from conftest import data_dir
from pyspark.sql import functions as F

from wafscope.functions import iso_instant
from wafscope.queries import batch

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_timeline_matches_numpy_histogram(spark, folder):
    path = data_dir(folder)
    micros = {r.line_no: r.epoch_us for r in batch.event_epoch_micros(spark, path).collect()}
    severity = dict(duck(path).sql("SELECT line_no, severity FROM waf_events").fetchall())
    n = batch.bin_count(spark, path).first().num_bins
    seconds = np.array([micros[k] / 1e6 for k in sorted(micros)])
    _, edges = np.histogram(seconds, bins=n)
    got = {(r.bin, r.severity): r.num_of_events for r in batch.attack_dynamics(spark, path).collect()}
    for level in ("info", "low", "medium", "high"):
        picked = np.array([micros[k] / 1e6 for k in sorted(micros) if severity[k] == level])
        expected, _ = np.histogram(picked, bins=edges)
        assert [got[(b, level)] for b in range(n)] == expected.tolist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_shares_and_totals(spark, folder):
    path = data_dir(folder)
    total = batch.blank_field_counts(spark, path).first().num_rows
    for name in ("top_attacker_ips", "top_countries", "top_browsers", "top_user_agents"):
        shares = [r.share for r in getattr(batch, name)(spark, path).collect()]
        assert abs(sum(shares) - 1) < 1e-9
    assert batch.user_agent_stats(spark, path).agg(F.sum("count")).first()[0] == total
    assert batch.attacks_by_type(spark, path).agg(F.sum("num_of_events")).first()[0] == total
    unknown = batch.unknown_severity_events(spark, path).agg(F.sum("num_of_events")).first()[0]
    assert unknown + sum(batch.severity_counts(spark, path).first()) == total
    outside = batch.events_outside_period(spark, path).first()
    assert sum(outside) == total


def _written_forms(moment: dt.datetime, offset_minutes: int) -> list[str]:
    """The six export forms of one instant (made-up values for the test)."""
    local = moment + dt.timedelta(minutes=offset_minutes)
    sign = "+" if offset_minutes >= 0 else "-"
    hh, mm = divmod(abs(offset_minutes), 60)
    base = local.strftime("%Y-%m-%dT%H:%M:%S")
    frac = f".{moment.microsecond:06d}".rstrip("0") if moment.microsecond else ""
    utc = moment.strftime("%Y-%m-%dT%H:%M:%S")
    return [f"{base}{frac}{sign}{hh:02d}:{mm:02d}", f"{base}{frac}{sign}{hh:02d}{mm:02d}",
            f"{utc}{frac}Z", f"{moment.strftime('%Y%m%dT%H%M%S')}{frac}Z", f"{utc}{frac}",
            f"{local.strftime('%Y%m%dT%H%M%S')}{frac}{sign}{hh:02d}{mm:02d}"]


def test_iso_parse_round_trip(spark):
    rng = random.Random(3)
    epoch = dt.datetime(1970, 1, 1)
    rows = []
    for _ in range(400):
        moment = epoch + dt.timedelta(seconds=rng.randrange(0, 4_000_000_000),
                                      microseconds=rng.choice([0, 0, 123000, 999999, 5]))
        offset = rng.choice([0, 180, 330, -300, -570, 840, -720])
        expected = (moment - epoch) // dt.timedelta(microseconds=1)
        rows += [(text, expected) for text in _written_forms(moment, offset)]
    df = spark.createDataFrame(rows, "ts string, expected bigint")
    wrong = df.where(~F.unix_micros(iso_instant("ts")).eqNullSafe(F.col("expected"))).collect()
    assert wrong == []


@pytest.mark.parametrize("name", [
    "attacks_by_type", "attack_dynamics", "attack_type_ranking", "top_attacker_ips",
    "top_ips_per_attack_type", "attack_type_severity", "duplicate_event_rows",
    "event_bin_assignment", "attack_type_dynamics", "protector_rules"])
def test_results_do_not_depend_on_file_layout(spark, tmp_path_factory, name):
    from compare import spark_rows

    src = data_dir("sf0.01")
    split = tmp_path_factory.getbasetemp() / "split-sf0.01"
    if not split.exists():
        spark.read.parquet(f"{src}/waf_events.parquet").repartition(7).write.parquet(
            str(split / "waf_events.parquet"))
        for table in ("webapp_meta", "protectors", "protector_rules"):
            spark.read.parquet(f"{src}/{table}.parquet").repartition(3).write.parquet(
                str(split / f"{table}.parquet"))
    query = getattr(batch, name)
    one = sorted(spark_rows(query(spark, src)), key=repr)
    many = sorted(spark_rows(query(spark, str(split))), key=repr)
    assert one == many
