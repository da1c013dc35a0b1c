"""Report sections kept current over a stream of event exports.

Each section has a ``start_*`` function, which stores the totals it needs of every
micro-batch, and a ``*_from_totals`` function, which computes the section from the
stored totals with the batch operators -- so the final state equals the batch
result over the same rows, whatever the arrival order:

* severity counters keep totals per severity text;
* the timeline keeps totals per (instant, severity), because its bins depend
  on the first and last instant of all events;
* the address and country rankings keep totals per key;
* the attack-type bars keep, per (type, severity), the count and the smallest
  line number -- export position, never arrival order, picks the severity;
* user-agent statistics keep totals per (type, agent), which is the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wafscope.functions import epoch_micros, iso_instant_strict
from wafscope.operators import ranking, timeline
from wafscope.operators.events import is_blank
from wafscope.operators.period import report_params
from wafscope.streaming.events import read_running, start_running_aggregate


def _rows():
    return F.count(F.lit(1))


def _summed(spark: SparkSession, root: str, *keys: str, count: str) -> DataFrame:
    return read_running(spark, root).groupBy(*keys).agg(F.sum(count).cast("bigint").alias(count))


def start_severity_totals(events: DataFrame, root: str, checkpoint: str,
                          **trigger) -> StreamingQuery:
    return start_running_aggregate(events, ["severity"], [_rows().alias("n")], root,
                                   checkpoint, **trigger)


def severity_counts_from_totals(spark: SparkSession, root: str) -> DataFrame:
    totals = read_running(spark, root)
    return totals.agg(*[
        F.coalesce(F.sum(F.when(F.col("severity") == level, F.col("n"))), F.lit(0))
        .cast("bigint").alias(f"num_of_{level}_attacks")
        for level in ("high", "medium", "low", "info")])


def start_instant_totals(events: DataFrame, root: str, checkpoint: str,
                         **trigger) -> StreamingQuery:
    t = epoch_micros(iso_instant_strict("ts", "line_no")).alias("t")
    return start_running_aggregate(events, [t, "severity"], [_rows().alias("n")], root,
                                   checkpoint, **trigger)


def attack_dynamics_from_totals(spark: SparkSession, root: str, meta: DataFrame) -> DataFrame:
    totals = read_running(spark, root)
    return timeline.dynamics_of_instants(totals, report_params(meta), weight="n")


def start_key_totals(events: DataFrame, column: str, alias: str, root: str, checkpoint: str,
                     drop_blank: bool = False, **trigger) -> StreamingQuery:
    source = events.where(~is_blank(column)) if drop_blank else events
    key = F.coalesce(F.col(column), F.lit("")).alias(alias)
    return start_running_aggregate(source, [key], [_rows().alias(ranking.COUNT)], root,
                                   checkpoint, **trigger)


def top_from_totals(spark: SparkSession, root: str, key: str, k: int = 10) -> DataFrame:
    return ranking.top_k_with_share(_summed(spark, root, key, count=ranking.COUNT), key, k)


def start_type_severity_totals(events: DataFrame, root: str, checkpoint: str,
                               **trigger) -> StreamingQuery:
    return start_running_aggregate(
        events, ["attack_type", "severity"],
        [F.min("line_no").alias("first_line_no"), _rows().alias("num_rows")],
        root, checkpoint, **trigger)


def attacks_by_type_from_totals(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    pairs = read_running(spark, root).groupBy("attack_type", "severity").agg(
        F.min("first_line_no").alias("first_line_no"), F.sum("num_rows").alias("num_rows"))
    return ranking.attacks_by_type_from_pairs(pairs, k)


def start_user_agent_totals(events: DataFrame, root: str, checkpoint: str,
                            **trigger) -> StreamingQuery:
    keys = [F.col("attack_type").alias("EVENT_ID"),
            F.coalesce(F.col("user_agent"), F.lit("")).alias("CLIENT_USERAGENT")]
    return start_running_aggregate(events, keys, [_rows().alias("count")], root, checkpoint,
                                   **trigger)


def user_agent_stats_from_totals(spark: SparkSession, root: str) -> DataFrame:
    return _summed(spark, root, "EVENT_ID", "CLIENT_USERAGENT", count="count")
