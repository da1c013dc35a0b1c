"""Addresses and attacking networks against Python's own reading of addresses."""

from __future__ import annotations

import collections
import ipaddress

from conftest import data_dir
from pyspark.sql import functions as F

from wafscope.operators import networks
from wafscope.queries import batch
from wafscope.sources.exports import read_events

# Made-up texts, right and wrong.
TEXTS = ["1.2.3.4", "255.255.255.255", "256.1.1.1", "01.2.3.4", "1.2.3", "1.2.3.4\n", " 1.2.3.4", "", "localhost",
         "::", "::1", "1::", "2001:DB8::a", "2001:db8:0:0:0:0:0:A", "2001:0db8::000a", "1:2:3:4:5:6:7:8",
         "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8::", "1:2:3:4::5:6:7:8", "1:2:3:4:5:6:7", ":1", "1:",
         ":::", "1::2::3", "12345::", "g::", "::ffff:1.2.3.4", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4",
         "::1.2.3.256", "::1.2.3.04", "::1.2.3.4:5", "fe80::1/64", "1.2.3.4.5", "::ffff:102:304"]


def _address(text):
    try:
        return ipaddress.ip_address(text)
    except ValueError:
        return None


def test_addresses_are_read_as_python_reads_them(spark):
    rows = spark.createDataFrame([(t,) for t in [*TEXTS, None]], "text string")
    found = dict(rows.select("text", networks.address_digits("text")).collect())
    assert found.pop(None) is None
    assert found == {t: a and a.packed.hex() for t in TEXTS for a in [_address(t)]}


def _expected(texts, parts):
    """Every prefix length from the longest, taking out the events of each network listed."""
    left = [a for a in map(_address, texts) if a]
    every, out = list(left), set()
    for lengths in networks.PREFIX_BITS:
        def network(address):
            length = lengths[address.version == 6]
            return ipaddress.ip_network((address, length), strict=False)
        own = collections.Counter(map(network, left))
        listed = {n for n, k in own.items() if k * parts >= len(texts)}
        for n in listed:
            inside = [a for a in every if a.version == n.version and a in n]
            digits = n.network_address.packed.hex()
            name = (":".join(f"{int(digits[i:i + 4], 16):x}" for i in range(0, 32, 4)) if n.version == 6
                    else str(n.network_address))
            out.add((f"{name}/{n.prefixlen}", own[n], len(inside), len(set(inside))))
        left = [a for a in left if network(a) not in listed]
    return out


def test_networks_equal_a_plain_version(spark):
    events = read_events(spark, data_dir("odd"))
    texts = [r[0] or "" for r in events.select("client_ip").collect()]
    found = [tuple(r) for r in batch.attacking_networks(spark, data_dir("odd")).collect()]
    assert len(found) == len(set(found)) > 3
    assert set(found) == _expected(texts, 100)


def test_spellings_and_small_exports(spark):
    texts = TEXTS * 2 + ["10.0.0.1"] * 5 + ["10.0.1.1", "10.0.1.2", "10.0.2.1", "10.9.0.1"]
    events = spark.createDataFrame([(t,) for t in texts], "client_ip string")
    for parts in (4, 20, 100):
        assert {tuple(r) for r in networks.attacking_networks(events, parts).collect()} == _expected(texts, parts)
    assert networks.attacking_networks(events.where(F.lit(False))).count() == 0
