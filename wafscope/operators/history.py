"""Comparisons of the current event export with those of earlier report periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope.functions import SEVERITY_LEVELS, epoch_micros, iso_instant_strict
from wafscope.functions.timestamps import local_wall_clock

COMPARED = ("severity", "attack_type", "client_ip", "country", "browser")
_TEXTS = ("attack_type", "severity", "client_ip", "country", "browser", "user_agent")


def _exports(events: DataFrame, past: DataFrame, *columns: str) -> DataFrame:
    """Rows of all exports; ``export_date`` is null for the current one."""
    current = events.withColumn("export_date", F.lit(None).cast("string"))
    return current.select("line_no", "export_date", "ts", *columns).unionByName(
        past.select("line_no", "export_date", "ts", *columns))


def new_attackers(events: DataFrame, past: DataFrame) -> DataFrame:
    """Addresses of the current export: new or returning, their events and first instant.

    One aggregate per address over all exports, folded in each task before the
    shuffle, so a busy address is no burden.
    """
    current = F.col("export_date").isNull()
    return (_exports(events, past, "client_ip").groupBy(F.col("client_ip").alias("ip"))
            .agg((F.count_if(~current) == 0).alias("is_new"), F.count_if(current).alias("num_of_events"),
                 F.min(iso_instant_strict("ts", "line_no")).alias("first_seen"))
            .where("num_of_events > 0"))


def attack_history(events: DataFrame, past: DataFrame, zone: str) -> DataFrame:
    """Events per day (in ``zone``) and severity level; what several exports hold counts once.

    An event counts as often as it stands in the export that has it most often.
    Rows are told apart by a 128-bit hash of their texts, so long texts are not
    shuffled.
    """
    texts = [F.coalesce(c, F.lit("")) for c in _TEXTS]
    lengths = [F.length(t) for t in texts]  # keeps ("ab", "c") apart from ("a", "bc")
    rows = (_exports(events, past, *_TEXTS).where(F.col("severity").isin(*SEVERITY_LEVELS))
            .select("export_date", "severity", epoch_micros(iso_instant_strict("ts", "line_no")).alias("t"),
                    F.md5(F.concat_ws("\n", *lengths, *texts)).alias("event")))
    most = (rows.groupBy("export_date", "severity", "t", "event").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("severity", "t", "event").agg(F.max("n").alias("n")))
    return (most.groupBy(F.to_date(local_wall_clock(F.col("t"), zone)).alias("day"), "severity")
            .agg(F.sum("n").alias("num_of_events")))


def report_changes(events: DataFrame, past: DataFrame) -> DataFrame:
    """Events per value of each ``COMPARED`` column, now and in the latest earlier export.

    The four severity levels are always listed, and no other severity; blank
    countries and browsers are left out.  Every row adds one to five counters,
    which are folded in each task before the shuffle.
    """
    latest = past.agg(F.max("export_date")).scalar()
    sides = events.select(F.lit(True).alias("current"), *COMPARED).unionByName(
        past.where(F.col("export_date") == latest).select(F.lit(False).alias("current"), *COMPARED))
    values = F.array(*[F.struct(F.lit(c).alias("section"), F.coalesce(c, F.lit("")).alias("item"))
                       for c in COMPARED])
    listed = (F.when(F.col("section") == "severity", F.col("item").isin(*SEVERITY_LEVELS))
              .when(F.col("section").isin("country", "browser"), F.col("item") != "").otherwise(True))
    levels = events.sparkSession.range(1).select(
        F.lit(None).cast("boolean").alias("current"), F.lit("severity").alias("section"),
        F.explode(F.array(*[F.lit(x) for x in SEVERITY_LEVELS])).alias("item"))
    counted = (sides.select("current", F.inline(values)).where(listed).unionByName(levels)
               .groupBy("section", "item")
               .agg(F.count_if(~F.col("current")).alias("previous_events"),
                    F.count_if("current").alias("current_events")))
    return counted.withColumn("change", F.col("current_events") - F.col("previous_events"))
