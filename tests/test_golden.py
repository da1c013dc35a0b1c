"""A hand-worked report over six events, section by section."""

from __future__ import annotations

import pytest
from tables import events, write_exports

from wafscope.queries import batch

# Made-up events: documentation addresses, invented agents.  Row 2 is 00:59:59Z,
# row 4 has a blank address, row 6 ('HIGH') sets the upper bound but counts nowhere.
GOLDEN = events([
    ("2020-07-11T00:00:00Z", "sqli", "high", "192.0.2.1", "France", "Firefox", "ua-a"),
    ("2020-07-11T03:59:59+03:00", "sqli", "low", "192.0.2.1", "France", "", "ua-a"),
    ("2020-07-11T01:00:00Z", "sqli", "high", "192.0.2.2", "", "Firefox", "ua;b"),
    ("2020-07-11T12:00:00Z", "xss", "medium", "", "Spain", "Chrome", ""),
    ("2020-07-11T12:30:00Z", "xss", "medium", "192.0.2.1", "France", "Firefox", ""),
    ("2020-07-12T00:00:00Z", "scan", "HIGH", "192.0.2.2", "Spain", "Chrome", "ua-a"),
])


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_exports(spark, str(tmp_path_factory.mktemp("golden")), GOLDEN)


def test_severity_counts(spark, golden):
    row = batch.severity_counts(spark, golden).first()
    assert tuple(row) == (2, 2, 1, 0)


def test_attack_dynamics(spark, golden):
    rows = batch.attack_dynamics(spark, golden).collect()
    assert len(rows) == 96
    nonzero = {(r.bin, r.severity): r.num_of_events for r in rows if r.num_of_events}
    assert nonzero == {(0, "high"): 1, (0, "low"): 1, (1, "high"): 1, (12, "medium"): 2}
    first = [r for r in rows if r.bin == 0][0]
    assert (first.bin_end - first.bin_start).total_seconds() == 3600


def test_attacks_by_type(spark, golden):
    rows = [tuple(r) for r in batch.attacks_by_type(spark, golden).orderBy("rank").collect()]
    assert rows == [(1, "sqli", 3, "LOW", False), (2, "xss", 2, "MEDIUM", False),
                    (3, "scan", 1, "HIGH", False)]


def test_top_lists(spark, golden):
    ips = [tuple(r) for r in batch.top_attacker_ips(spark, golden).orderBy("rank").collect()]
    assert ips == [(1, "192.0.2.1", 3, 0.5), (2, "192.0.2.2", 2, 2 / 6), (3, "", 1, 1 / 6)]
    cns = [tuple(r) for r in batch.top_countries(spark, golden).orderBy("rank").collect()]
    assert cns == [(1, "France", 3, 0.6), (2, "Spain", 2, 0.4)]
    uas = [tuple(r) for r in batch.top_browsers(spark, golden).orderBy("rank").collect()]
    assert uas == [(1, "Firefox", 3, 0.6), (2, "Chrome", 2, 0.4)]


def test_user_agent_stats(spark, golden):
    rows = sorted(tuple(r) for r in batch.user_agent_stats(spark, golden).collect())
    assert rows == [("scan", "ua-a", 1), ("sqli", "ua-a", 2), ("sqli", "ua;b", 1), ("xss", "", 2)]


def test_report_header(spark, golden):
    assert tuple(batch.report_header(spark, golden).first()) == (
        "shop.example", "11.07.2020", "12.07.2020")
