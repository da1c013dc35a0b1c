"""Ranking operators: top-k lists, per-group top-k, complete rankings.

Tie order is fixed everywhere: count descending, then key ascending by code
point (Spark compares strings as UTF-8 bytes, which is code-point order).

* Top-k of one list uses ``orderBy().limit()``, which Spark plans as
  ``TakeOrderedAndProject``: each task keeps its own k best rows and only those
  reach one final task.  Ranks and shares are computed over those k rows.
* Top-k per group uses ``row_number() <= k`` over a partitioned window; Spark
  inserts a partial ``WindowGroupLimit`` before the shuffle, so a group with
  millions of keys still sends at most k rows per task.
* A complete ranking (no limit) is numbered with :func:`ordered_index`, which
  range-partitions the rows instead of funnelling them through one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wafscope.operators.counts import type_severity_pairs
from wafscope.session import staged

COUNT = "num_of_events"
_ROW_ID_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def rank_order(key: str, count: str = COUNT) -> list[Column]:
    return [F.desc(count), F.asc(key)]


def top_k_with_share(counts: DataFrame, key: str, k: int = 10,
                     count: str = COUNT) -> DataFrame:
    """The k keys with most rows, with rank 1..k and each one's share of the k."""
    top = counts.orderBy(*rank_order(key, count)).limit(k)
    in_order = Window.orderBy(*rank_order(key, count))  # at most k rows
    everything = Window.partitionBy()
    return top.select(
        F.row_number().over(in_order).cast("int").alias("rank"),
        key,
        count,
        (F.col(count) / F.sum(count).over(everything)).cast("double").alias("share"),
    )


def top_k_per_group(counts: DataFrame, groups: list[str], key: str, k: int = 10,
                    count: str = COUNT) -> DataFrame:
    """The k keys with most rows within every group, with rank 1..k.

    ``counts`` is usually an aggregate keyed on (group, key), shuffled on both.
    The window then needs the rows clustered by group alone, a second shuffle;
    it is kept on purpose: a partial ``WindowGroupLimit`` first cuts every
    task's rows to k per group, so a group holding a third of all keys still
    sends at most k rows per task instead of landing whole in one task.
    """
    window = Window.partitionBy(*groups).orderBy(*rank_order(key, count))
    return (counts.withColumn("rank", F.row_number().over(window).cast("int"))
            .where(F.col("rank") <= k))


def with_group_share(top: DataFrame, groups: list[str], count: str = COUNT) -> DataFrame:
    """Share of each row's count within its group (groups hold at most k rows)."""
    return top.withColumn(
        "share", (F.col(count) / F.sum(count).over(Window.partitionBy(*groups))).cast("double"))


def ordered_index(df: DataFrame, order: list[Column], name: str = "seq",
                  num_partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N in ``order`` without collecting them into one partition.

    The rows are range-partitioned, sorted within each partition and written
    to the shared checkpoint folder, each with its partition and position from
    ``monotonically_increasing_id`` (partition index in the high bits, position
    in the low 33).  The per-partition row counts -- one row per partition, a
    size we choose, so broadcasting them is safe -- give each partition its
    starting offset.  The positions are written down, so the numbering
    survives executor loss.  ``order`` must make the order total (include a
    unique key).  The result itself comes in no order.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = staged(df.repartitionByRange(parts, *order)
                    .sortWithinPartitions(*order)
                    .withColumn("_row_id", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright(F.col("_row_id"), _ROW_ID_BITS)
    position = F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_ID_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0))
                           .alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.select(
        (F.col("_offset") + position + F.lit(1)).cast("bigint").alias(name), *df.columns)


def attack_type_counts(raw: DataFrame) -> DataFrame:
    """Rows per attack type (exact text), without limit."""
    return raw.groupBy("attack_type").agg(F.count(F.lit(1)).alias(COUNT))


def attack_type_ranking(raw: DataFrame) -> DataFrame:
    """Every attack type with its rank by rows (count descending, type ascending)."""
    ranked = ordered_index(attack_type_counts(raw), rank_order("attack_type"), "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "attack_type", COUNT)


def _type_summary(pairs: DataFrame) -> DataFrame:
    """Per attack type: rows and the severity shown (first appearance that comes last)."""
    return pairs.groupBy("attack_type").agg(
        F.sum("num_rows").cast("bigint").alias(COUNT),
        F.max_by("severity", "first_line_no").alias("severity"))


def attacks_by_type(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k leading attack types with their severity label, plus an ``Others`` row.

    ``Others`` (rank k + 1, severity ``INFO``, ``is_others`` true) exists only
    with more than k types and folds all unlisted types.
    """
    return _with_others(type_severity_pairs(raw), raw.agg(F.count(F.lit(1))), k)


def attacks_by_type_from_pairs(pairs: DataFrame, k: int = 10) -> DataFrame:
    """:func:`attacks_by_type` from (attack_type, severity, first_line_no, num_rows)."""
    return _with_others(pairs, pairs.agg(F.coalesce(F.sum("num_rows"), F.lit(0))), k)


def _with_others(pairs: DataFrame, total: DataFrame, k: int) -> DataFrame:
    """The k leading types and, from the ``total`` row count, what the others add up to."""
    order = rank_order("attack_type")
    top = _type_summary(pairs).orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "attack_type", COUNT,
        F.upper("severity").alias("severity"), F.lit(False).alias("is_others"))
    listed = top.agg(F.collect_list(F.struct(*top.columns)).alias("listed"),  # at most k rows
                     F.coalesce(F.sum(COUNT), F.lit(0)).alias("n"))
    others = F.struct(F.lit(k + 1).alias("rank"), F.lit("Others").alias("attack_type"),
                      (total.scalar() - F.col("n")).cast("bigint").alias(COUNT),
                      F.lit("INFO").alias("severity"), F.lit(True).alias("is_others"))
    return listed.select(F.inline(F.concat("listed", F.array(others)))).where(F.col(COUNT) > 0)


def attack_type_remainder(raw: DataFrame, k: int = 10) -> DataFrame:
    """One row: number of types, rows of the top k, rows of the rest, whether Others shows."""
    counts = attack_type_counts(raw)
    top = counts.orderBy(*rank_order("attack_type")).limit(k).agg(F.coalesce(F.sum(COUNT), F.lit(0)))
    totals = counts.agg(F.count(F.lit(1)).alias("num_types"), F.coalesce(F.sum(COUNT), F.lit(0)).alias("_all"))
    return totals.withColumn("top_events", top.scalar()).select(
        "num_types", "top_events", (F.col("_all") - F.col("top_events")).alias("remainder"),
        (F.col("num_types") > k).alias("has_others"))
