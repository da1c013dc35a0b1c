"""Networks that send most attacks, each at the prefix length that explains them.

Addresses are counted once, whatever their spelling; every shorter prefix is
then added up from the next longer one, so each step works on fewer rows and a
busy network is folded in each task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafscope.session import staged

# Prefix lengths in bits, IPv4 and IPv6, from single addresses to large networks.
PREFIX_BITS = ((32, 128), (24, 64), (16, 48), (8, 32))
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"


def _octets(text: Column) -> Column:
    """Eight hexadecimal digits of a dotted IPv4 address."""
    return F.array_join(F.transform(F.split(text, r"\."), lambda x: F.lpad(F.conv(x, 10, 16), 2, "0")), "")


def address_digits(text: Column | str) -> Column:
    """The hexadecimal digits of an address, 8 for IPv4 and 32 for IPv6; null for other text.

    All spellings of an IPv6 address give the same digits: either letter case,
    zeros left out, and the last four bytes written as an IPv4 address.
    """
    text = F.col(text) if isinstance(text, str) else text
    none = F.array().cast("array<string>")
    tail = F.regexp_extract(text, rf":({_IPV4})\z", 1)
    tail_digits = _octets(tail)
    plain = F.when(tail == "", text).otherwise(F.concat(
        F.substring(text, F.lit(1), F.length(text) - F.length(tail)),
        F.substring(tail_digits, 1, 4), F.lit(":"), F.substring(tail_digits, 5, 4)))
    # A double colon stands for one or more groups of zeros.
    halves = F.transform(F.split(plain, "::"), lambda x: F.when(x == "", none).otherwise(F.split(x, ":")))
    groups = F.flatten(halves)
    valid = (F.forall(groups, lambda x: x.rlike(r"\A[0-9A-Fa-f]{1,4}\z"))
             & (((F.size(halves) == 1) & (F.size(groups) == 8)) | ((F.size(halves) == 2) & (F.size(groups) < 8))))
    every = F.concat(F.get(halves, F.lit(0)), F.array_repeat(F.lit("0"), 8 - F.size(groups)),
                     F.coalesce(F.get(halves, F.lit(1)), none))
    ipv6 = F.array_join(F.transform(every, lambda x: F.lpad(x, 4, "0")), "")
    return F.lower(F.when(text.rlike(rf"\A{_IPV4}\z"), _octets(text)).when(valid, ipv6))


def _network(digits: Column, is_ipv6: Column, bits: Column) -> Column:
    """``first address/length``; IPv6 as eight groups without leading zeros."""

    def address(width: int, size: int, base: int, separator: str) -> Column:
        padded = F.rpad(digits, width, "0")
        parts = F.transform(F.sequence(F.lit(1), F.lit(width), F.lit(size)),
                            lambda at: F.conv(F.substring(padded, at, F.lit(size)), 16, base))
        return F.lower(F.array_join(parts, separator))

    return F.concat(F.when(is_ipv6, address(32, 4, 16, ":")).otherwise(address(8, 2, 10, ".")),
                    F.lit("/"), bits.cast("string"))


def attacking_networks(raw: DataFrame, parts: int = 100) -> DataFrame:
    """Networks with at least one part in ``parts`` of all events outside the smaller networks listed.

    ``own_events`` are those events, so they add up to no more than all events
    and at most ``parts`` networks are listed.  ``num_of_events`` and
    ``num_of_clients`` count everything in the network.  Text that is no address
    is in no network but counts among all events.
    """
    texts = raw.groupBy("client_ip").agg(F.count(F.lit(1)).alias("n"))
    addresses = staged(texts.groupBy(address_digits("client_ip").alias("digits")).agg(F.sum("n").alias("n")),
                       "addresses")
    total = addresses.agg(F.sum("n")).first()[0] or 0
    is_listed = F.col("own") * parts >= total
    level = addresses.where("digits is not null").select(
        "digits", (F.length("digits") == 32).alias("is_ipv6"), F.col("n").alias("own"), "n",
        F.lit(1).cast("long").alias("clients"))
    listed = []
    for ipv4_bits, ipv6_bits in PREFIX_BITS:
        bits = F.when(F.col("is_ipv6"), ipv6_bits).otherwise(ipv4_bits)
        if listed:
            level = (level.groupBy("is_ipv6", F.substring("digits", F.lit(1), (bits / 4).cast("int")).alias("digits"))
                     .agg(F.sum(F.when(is_listed, 0).otherwise(F.col("own"))).alias("own"),
                          F.sum("n").alias("n"), F.sum("clients").alias("clients")))
        listed.append(level.where(is_listed).select(
            _network(F.col("digits"), F.col("is_ipv6"), bits).alias("network"), F.col("own").alias("own_events"),
            F.col("n").alias("num_of_events"), F.col("clients").alias("num_of_clients")))
    return reduce(DataFrame.unionAll, listed)
