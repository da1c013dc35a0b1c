"""How single clients behave over time: attack sessions, peak rates and escalations.

One address may send a third of all events, so its events are never gathered
in one task: they are first folded into short spans of time, and only those
are put in order per address.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wafscope.functions import SEVERITY_LEVELS, epoch_micros, iso_instant_strict
from wafscope.operators.ranking import ordered_index
from wafscope.session import staged

SECOND_US = 1_000_000
PAUSE_US = 1800 * SECOND_US     # a longer pause ends a session
RATE_SPAN_US = 60 * SECOND_US   # the span in which a peak rate is counted
ESCALATION_US = 3600 * SECOND_US   # a severe attack this soon after a probe is an escalation
_BLOCK_SPANS = 10               # spans of an address that one group of rows covers


def _client_events(raw: DataFrame, *keep: str) -> DataFrame:
    """``ip`` and ``t``, the instant in epoch microseconds, plus the ``keep`` columns."""
    return raw.select(F.coalesce("client_ip", F.lit("")).alias("ip"),
                      epoch_micros(iso_instant_strict("ts", "line_no")).alias("t"), *keep)


def attack_sessions(raw: DataFrame, pause_us: int = PAUSE_US) -> DataFrame:
    """Each address's events joined into sessions without a pause above ``pause_us``.

    ``attack_types`` are in order of first appearance (instant, then line
    number) and ``severity`` is the highest known level, null without one.
    Events in the same fixed slot of ``pause_us`` always share a session, so
    the order is worked out over slots, whose number follows the length of
    time and not that of the export.
    """
    levels = F.array(*[F.lit(x) for x in SEVERITY_LEVELS])
    slots = (_client_events(raw, "line_no", "attack_type", "severity")
             .groupBy("ip", F.expr(f"(t - pmod(t, {pause_us})) div {pause_us}").alias("slot"), "attack_type")
             .agg(F.min(F.struct("t", "line_no")).alias("first"), F.max("t").alias("last"),
                  F.count(F.lit(1)).alias("n"), F.max(F.array_position(levels, F.col("severity"))).alias("level")))
    in_order = Window.partitionBy("ip").orderBy("first")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    sessions = (slots.withColumn("starts", F.coalesce(F.col("first.t") - before > pause_us, F.lit(True)))
                .withColumn("session", F.count_if("starts").over(
                    in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    per_type = sessions.groupBy("ip", "session", "attack_type").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"),
        F.max("level").alias("level"))
    joined = per_type.groupBy("ip", "session").agg(
        F.min("first.t").alias("start"), F.max("last").alias("end"), F.sum("n").alias("num_of_events"),
        F.array_sort(F.collect_list(F.struct("first", "attack_type"))).alias("types"),
        F.max("level").alias("level"))
    return joined.select(
        "ip", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"),
        "num_of_events", F.col("types.attack_type").alias("attack_types"),
        F.get(levels, F.col("level").cast("int") - 1).alias("severity"))


def attack_chains(raw: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Sequences of two or more attack types that many sessions hold, others between them or not.

    A session counts with its types in order of first appearance, if it has two
    or more.  ``share`` is of these sessions; chains below ``least_share`` are left
    out.  The chains are mined by prefix (PrefixSpan), over sessions written once
    to the shared checkpoint folder.
    """
    sessions = staged(attack_sessions(raw).where(F.size("attack_types") > 1).select(
        F.transform("attack_types", lambda kind: F.array(kind)).alias("sequence")), "sessions")
    total, longest = sessions.agg(F.count(F.lit(1)), F.max(F.size("sequence"))).first()
    # Half a session less than the least number, so that rounding can't exclude it.
    least = max(1, math.ceil(round(least_share * total, 6)))
    miner = PrefixSpan(minSupport=(least - 0.5) / max(total, 1), maxPatternLength=longest or 1)
    chains = (miner.findFrequentSequentialPatterns(sessions)
              .select(F.flatten("sequence").alias("chain"), F.col("freq").alias("num_of_sessions"))
              .where(F.size("chain") > 1))
    ranked = ordered_index(chains, [F.desc("num_of_sessions"), F.asc("chain")], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "chain", "num_of_sessions",
                         (F.col("num_of_sessions") / F.lit(total)).alias("share"))


def client_peak_rates(raw: DataFrame, span_us: int = RATE_SPAN_US) -> DataFrame:
    """The most events of each address within any span of ``span_us``, and when the first such span starts.

    A span includes its start and excludes its end; a fullest one can always
    start at an event.  The events before a span's start and before its end
    are both running counts, so the work doesn't grow with the number of
    events in a span.  An address is cut into blocks of time that also hold the
    events of the span after them.
    """
    block_us = _BLOCK_SPANS * span_us
    instants = _client_events(raw).groupBy("ip", "t").agg(F.count(F.lit(1)).alias("n"))
    block = F.expr(f"(t - pmod(t, {block_us})) div {block_us}")
    own = F.struct(block.alias("block"), F.lit(True).alias("own"))
    previous = F.struct((block - 1).alias("block"), F.lit(False).alias("own"))
    near_start = F.expr(f"pmod(t, {block_us})") < span_us
    blocks = instants.select("ip", "t", "n", F.inline(
        F.when(near_start, F.array(own, previous)).otherwise(F.array(own))))
    group = Window.partitionBy("ip", "block")
    earlier = group.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    counted = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # Each instant adds its events at its time, and asks for the count at the end of its span.
    event = F.struct(F.col("t").alias("at"), F.col("n").alias("adds"), F.lit(None).cast("long").alias("start"))
    ends = F.struct((F.col("t") + span_us).alias("at"), F.lit(0).cast("long").alias("adds"), F.col("t").alias("start"))
    points = counted.select("ip", "block", "before", F.inline(
        F.when(F.col("own"), F.array(event, ends)).otherwise(F.array(event))))
    # At equal times the ends come first: an event there is outside the span.
    so_far = group.orderBy("at", "adds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (F.sum("adds").over(so_far) - F.col("before")).alias("inside")
    peaks = (points.select("ip", "start", inside).where("start is not null").groupBy("ip")
             .agg(F.max(F.struct("inside", (-F.col("start")).alias("start"))).alias("peak")))
    return peaks.select("ip", F.col("peak.inside").alias("peak_events"),
                        F.timestamp_micros(-F.col("peak.start")).alias("peak_start"))


def attack_steps(raw: DataFrame) -> DataFrame:
    """What tells an escalation: the address and instant of each probe (severity ``info``) and severe attack
    (``high``), the latter with ``attack`` as ``(line_no, attack_type)``.
    """
    steps = _client_events(raw.where(F.col("severity").isin("info", "high")), "line_no", "attack_type", "severity")
    return steps.select("ip", "t", (F.col("severity") == "info").alias("probe"), F.when(
        F.col("severity") == "high", F.struct("line_no", "attack_type")).alias("attack"))


def slot_of(t: str, length_us: int) -> Column:
    """The slot of time, ``length_us`` long, that an instant in epoch microseconds lies in."""
    return F.expr(f"({t} - pmod({t}, {length_us})) div {length_us}")


def first_escalations(steps: DataFrame, within_us: int = ESCALATION_US) -> DataFrame:
    """The earliest severe attack of each address that follows a probe by at most ``within_us``.

    ``steps`` may hold an instant several times.  The latest earlier probe is
    looked up within slots of ``within_us``, each with the probes of the slot
    before it, so an address that is busy for days is spread over many tasks.
    """
    slot = slot_of("t", within_us)
    own = F.struct(slot.alias("slot"), F.col("attack").alias("attack"))
    following = F.struct((slot + 1).alias("slot"), F.lit(None).cast(steps.schema["attack"].dataType).alias("attack"))
    slots = steps.select("ip", "t", "probe", F.inline(
        F.when(F.col("probe"), F.array(own, following)).otherwise(F.array(own))))
    # By value of t: rows of the same instant are not earlier.
    earlier = Window.partitionBy("ip", "slot").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    found = slots.withColumn("probe_t", F.max(F.when(F.col("probe"), F.col("t"))).over(earlier)).where(
        F.col("attack").isNotNull() & (F.col("t") - F.col("probe_t") <= within_us))
    return earliest_alerts(found.select(
        "ip", F.timestamp_micros("probe_t").alias("probe_ts"), F.timestamp_micros("t").alias("attack_ts"),
        F.col("attack.line_no").alias("line_no"), F.col("attack.attack_type").alias("attack_type")))


def earliest_alerts(alerts: DataFrame) -> DataFrame:
    """One alert per address: the earliest attack, with the latest probe before it and the first line number."""
    order = F.struct("attack_ts", (-F.unix_micros("probe_ts")).alias("before"), "line_no", "attack_type")
    return alerts.groupBy("ip").agg(F.min(order).alias("first")).select(
        "ip", F.timestamp_micros(-F.col("first.before")).alias("probe_ts"), "first.attack_ts", "first.line_no",
        "first.attack_type")
