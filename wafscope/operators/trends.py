"""Long-term trends of attack types: how many clients send them, and when their rate changed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wafscope.functions import epoch_micros, iso_instant_strict
from wafscope.functions.timestamps import local_wall_clock

SKETCH_SIZE = 14        # log2 of a sketch's registers: a standard error of 0.8 %, at most 16 KB
_SAME_COST = 1e-9       # costs that differ by less are equal


def _day(zone: str) -> Column:
    """The calendar date of an event in ``zone``."""
    return F.to_date(local_wall_clock(epoch_micros(iso_instant_strict("ts", "line_no")), zone))


def daily_client_sketches(events: DataFrame, zone: str) -> DataFrame:
    """``(attack_type, day, sketch)``: a HyperLogLog summary of the clients of each type and day.

    Sketches of several exports are added up by :func:`merged_sketches`; an
    event that is in two of them, or twice in one, changes nothing.
    """
    return (events.select("attack_type", _day(zone).alias("day"), F.coalesce("client_ip", F.lit("")).alias("ip"))
            .groupBy("attack_type", "day").agg(F.hll_sketch_agg("ip", SKETCH_SIZE).alias("sketch")))


def merged_sketches(*sketches: DataFrame) -> DataFrame:
    """One sketch per attack type and day from those of several exports."""
    every = sketches[0]
    for more in sketches[1:]:
        every = every.unionByName(more)
    return every.groupBy("attack_type", "day").agg(F.hll_union_agg("sketch").alias("sketch"))


def distinct_attackers(sketches: DataFrame, days: int) -> DataFrame:
    """Estimated clients of each type per day, and over the ``days`` days that end with it.

    ``sketches`` has one row per type and day, so a type has as many rows as
    there are days, however many events it has.
    """
    period = (Window.partitionBy("attack_type").orderBy(F.unix_date("day"))
              .rangeBetween(1 - days, Window.currentRow))
    return sketches.select(
        "attack_type", "day", F.hll_sketch_estimate("sketch").alias("clients"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(period)).alias("clients_in_period"))


def level_stretches(counts: np.ndarray) -> list[tuple[int, int]]:
    """Cut daily counts into stretches of a steady rate: ``(first day, days)`` of each.

    Every stretch of L days with S events costs ``3 ln D - S ln(S / L)``, D being
    all days: the likelihood of a constant Poisson rate against the price of a
    further cut.  The cheapest cut is found from the last day backwards.  Of
    equal ones the one with fewest stretches is taken, then with the longest
    first, second, ... stretch.
    """
    days, total = len(counts), np.append(0, np.cumsum(counts))
    cost, stretches, length = np.zeros(days + 1), np.zeros(days + 1, np.int64), np.zeros(days, np.int64)
    for first in range(days - 1, -1, -1):
        events, span = (total[first + 1:] - total[first]).astype(float), np.arange(1, days - first + 1)
        whole = 3 * np.log(days) - events * np.log(np.maximum(events, 1e-300) / span) + cost[first + 1:]
        least = whole.min()
        near = np.flatnonzero(whole <= least + _SAME_COST * max(1.0, abs(least)))
        best = near[np.lexsort((-near, stretches[first + 1:][near]))[0]]
        cost[first], stretches[first], length[first] = whole[best], stretches[first + 1 + best] + 1, best + 1
    out, first = [], 0
    while first < days:
        out.append((first, int(length[first])))
        first += int(length[first])
    return out


def attack_rate_shifts(events: DataFrame, zone: str) -> DataFrame:
    """Stretches of days in which an attack type came at a steady rate; each new one is a shift.

    Events are counted per type and day first, so a type has one row per day.
    Days without events count, from the first to the last day of all types.
    """
    daily = events.groupBy("attack_type", F.unix_date(_day(zone)).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    extent = daily.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()

    def cut(rows: pa.Table) -> pa.Table:
        first, last = (rows.column("extent")[0].as_py()[k] for k in ("first", "last"))
        counts = np.zeros(last - first + 1, np.int64)
        counts[rows.column("day").to_numpy() - first] = rows.column("n").to_numpy()
        found = level_stretches(counts)
        events = [int(counts[low:low + n].sum()) for low, n in found]
        return pa.table({
            "attack_type": pa.array([rows.column("attack_type")[0].as_py()] * len(found), pa.string()),
            "first_day": pa.array([first + low for low, _ in found], pa.int32()).cast(pa.date32()),
            "last_day": pa.array([first + low + n - 1 for low, n in found], pa.int32()).cast(pa.date32()),
            "num_of_events": pa.array(events, pa.int64()),
            "events_per_day": pa.array([s / n for s, (_, n) in zip(events, found)], pa.float64())})

    return daily.withColumn("extent", extent).groupBy("attack_type").applyInArrow(
        cut, "attack_type string, first_day date, last_day date, num_of_events long, events_per_day double")
